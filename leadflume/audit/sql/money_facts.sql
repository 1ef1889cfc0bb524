SELECT * FROM {{fact_funnel}} WHERE measure IN ('marketing spend', 'deal_revenue')
