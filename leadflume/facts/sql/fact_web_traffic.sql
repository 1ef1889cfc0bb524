SELECT * FROM {{fact_funnel}} WHERE measure = 'web_traffic'
