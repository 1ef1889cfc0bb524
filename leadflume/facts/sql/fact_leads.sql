SELECT * FROM {{fact_funnel}} WHERE measure = 'leads'
