SELECT
    cohort_month, measure, s.product,
    CAST(coalesce(sum(value) FILTER (f.product = s.product), 0) AS DECIMAL(20, 4)) AS blended_total,
    CAST(coalesce(sum(value) FILTER (contains(product_orig, s.product)), 0) AS DECIMAL(20, 4)) AS explicit_total,
    CAST(explicit_total - blended_total AS DECIMAL(20, 4)) AS difference
FROM {{fact_funnel}} f, {{default_split}} s
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, measure, s.product
