SELECT measure, funnel_month, CAST(sum(value) AS DECIMAL(20, 4)) AS total FROM {{fact_funnel}} GROUP BY ALL
