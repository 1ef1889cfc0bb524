SELECT * FROM {{fact_funnel}} WHERE measure IN ('tour_created', 'tour_scheduled')
