SELECT measure, funnel_date, true_paid, amount FROM {{crm_events}} WHERE measure IN ('tour_created', 'tour_scheduled')
