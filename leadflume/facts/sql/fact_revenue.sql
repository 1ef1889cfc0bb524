SELECT * FROM {{fact_funnel}} WHERE measure = 'deal_revenue'
