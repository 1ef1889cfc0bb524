SELECT
    CASE grouping(region, city, unit) WHEN 0 THEN 'unit' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'all' END
        AS geo_level,
    region, city, unit,
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    CAST(sum(value) FILTER (measure = 'won') AS DECIMAL(20, 4)) AS won,
    CAST(sum(value) FILTER (measure = 'deal_revenue') AS DECIMAL(20, 4)) AS deal_revenue,
    CAST(marketing_spend AS DOUBLE) / nullif(leads, 0) AS cost_per_lead,
    CAST(deal_revenue AS DOUBLE) / nullif(marketing_spend, 0) AS roas
FROM {{fact_funnel}}
WHERE measure IN ('marketing spend', 'leads', 'won', 'deal_revenue')
GROUP BY ROLLUP (region, city, unit)
