WITH daily AS (
    SELECT funnel_date, city, product, measure, sum(value) AS value
    FROM {{fact_funnel}}
    WHERE measure IN ('marketing spend', 'leads') AND funnel_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(funnel_date), max(funnel_date), INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM daily
), grid AS (
    SELECT * FROM calendar, (SELECT DISTINCT city, product FROM daily WHERE measure = 'marketing spend')
)
SELECT
    report_date, g.city, g.product,
    CAST(coalesce(sum(value) FILTER (measure = 'marketing spend'), 0) AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(coalesce(sum(value) FILTER (measure = 'leads'), 0) AS DECIMAL(20, 4)) AS leads,
    CAST(marketing_spend AS DOUBLE) / nullif(leads, 0) AS cost_per_lead
FROM grid g
LEFT JOIN daily d ON d.city = g.city AND d.product = g.product
    AND d.funnel_date BETWEEN report_date - 27 AND report_date
GROUP BY report_date, g.city, g.product
