-- A counted visitor adds 1 to the total unless the product is unknown text.
WITH states AS (
    SELECT *, false AS merged FROM visits WHERE received_at < TIMESTAMP '2025-01-01'
    UNION ALL SELECT *, true FROM visits
), counted AS (
    SELECT DISTINCT merged, anonymous_id, dau_date, unit, city, region, product_orig, true_paid, cohort_date
    FROM (SELECT *, min(dau_date) OVER (PARTITION BY merged, anonymous_id) AS cohort_date FROM states)
    JOIN {{places}} USING (city)
    WHERE product_orig IS NULL OR product_orig IN ('Team', 'Share', 'Meet', 'Not Specified')
)
SELECT
    dau_date AS funnel_date, cohort_date,
    CAST(count(*) FILTER (NOT merged) AS DECIMAL(20, 4)) AS total_before,
    CAST(count(*) FILTER (merged) AS DECIMAL(20, 4)) AS total_after
FROM counted
GROUP BY ALL
HAVING total_before != total_after
