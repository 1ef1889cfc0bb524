WITH facts AS (
    SELECT * FROM {{fact_funnel}} WHERE cohort_month IS NOT NULL
), spent AS (
    SELECT cohort_month, city, product, CAST(sum(value) AS DECIMAL(20, 4)) AS marketing_spend
    FROM facts WHERE measure = 'marketing spend'
    GROUP BY ALL
), earned AS (
    SELECT *, sum(value) OVER (PARTITION BY cohort_month, city, product ORDER BY funnel_date) AS so_far
    FROM facts WHERE measure = 'deal_revenue' AND funnel_date IS NOT NULL AND value IS NOT NULL
)
SELECT
    cohort_month, city, product, marketing_spend,
    CAST(coalesce(sum(value), 0) AS DECIMAL(20, 4)) AS deal_revenue,
    min(funnel_date) FILTER (so_far >= marketing_spend) AS payback_date,
    CAST(payback_date - cohort_month AS INTEGER) AS payback_days
FROM spent LEFT JOIN earned USING (cohort_month, city, product)
WHERE marketing_spend > 0
GROUP BY cohort_month, city, product, marketing_spend
