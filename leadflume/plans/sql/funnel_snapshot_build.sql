SELECT * FROM {{fact_funnel}}
