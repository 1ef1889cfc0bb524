WITH monthly AS (
    SELECT cohort_month, funnel_month, measure, sum(value) AS value FROM {{fact_funnel}} GROUP BY ALL
), ages AS (
    SELECT cohort_month, value AS leads, unnest(range(datediff('month', cohort_month, DATE '2025-02-01') + 1)) AS age
    FROM monthly
    WHERE measure = 'leads'
)
SELECT
    a.cohort_month, o.measure, CAST(age AS INTEGER) AS age_months, CAST(a.leads AS DECIMAL(20, 4)) AS leads,
    CAST(coalesce(sum(m.value), 0) AS DECIMAL(20, 4)) AS cumulative, CAST(cumulative AS DOUBLE) / a.leads AS per_lead
FROM ages a
JOIN (VALUES ('opptys'), ('tour_scheduled'), ('won'), ('deal_revenue')) AS o(measure) ON true
LEFT JOIN monthly m
    ON m.cohort_month = a.cohort_month AND m.measure = o.measure
    AND datediff('month', m.cohort_month, m.funnel_month) <= age
GROUP BY a.cohort_month, o.measure, age, a.leads
