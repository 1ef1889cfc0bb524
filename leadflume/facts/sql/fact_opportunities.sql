SELECT * FROM {{fact_funnel}} WHERE measure = 'opptys'
