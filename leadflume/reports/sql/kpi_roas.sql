SELECT
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'deal_revenue') AS DECIMAL(20, 4)) AS deal_revenue,
    CAST(deal_revenue AS DOUBLE) / nullif(marketing_spend, 0) AS roas
FROM {{past_year_event_facts}}
WHERE product IN ('Share', 'Meet')
