SELECT DISTINCT unnest(['product', 'city']) AS dimension, unnest([product, city]) AS value FROM {{fact_funnel}}
