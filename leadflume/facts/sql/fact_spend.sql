SELECT * FROM {{fact_funnel}} WHERE measure = 'marketing spend'
