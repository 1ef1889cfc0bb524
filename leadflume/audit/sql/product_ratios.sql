SELECT
    city, product,
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    CAST(sum(value) FILTER (measure = 'won') AS DECIMAL(20, 4)) AS won,
    CAST(sum(value) FILTER (measure = 'deal_revenue') AS DECIMAL(20, 4)) AS deal_revenue,
    CAST(won AS DOUBLE) / nullif(leads, 0) AS win_rate, CAST(deal_revenue AS DOUBLE) / nullif(won, 0) AS revenue_per_win
FROM {{fact_funnel}}
WHERE measure IN ('leads', 'won', 'deal_revenue')
GROUP BY city, product
