WITH triangle AS (
    SELECT * FROM {{cohort_maturation}} WHERE cohort_month + to_months(age_months) < DATE '2025-02-01'
), growth AS (
    SELECT a.measure, a.age_months,
        if(sum(a.cumulative) > 0 AND sum(b.cumulative) > 0, sum(b.cumulative) / sum(a.cumulative), 1) AS factor
    FROM triangle a JOIN triangle b
        ON (b.cohort_month, b.measure, b.age_months) = (a.cohort_month, a.measure, a.age_months + 1)
    GROUP BY ALL
), latest AS (
    SELECT cohort_month, measure, max(age_months) AS age_months, arg_max(cumulative, age_months) AS observed
    FROM triangle GROUP BY ALL
), projection AS (
    SELECT *,
        observed * coalesce((
            SELECT product(factor) FROM growth g WHERE g.measure = l.measure AND g.age_months >= l.age_months
        ), 1) AS projected
    FROM latest l
), costs AS (
    SELECT cohort_month, sum(value) AS cost FROM {{fact_spend}} GROUP BY ALL
)
SELECT p.*, CAST(coalesce(cost, 0) AS DECIMAL(20, 4)) AS marketing_spend,
    CASE WHEN cost > 0 THEN projected / cost END AS projected_per_dollar
FROM projection p LEFT JOIN costs USING (cohort_month)
