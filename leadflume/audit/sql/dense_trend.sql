SELECT
    cohort_week AS timespan, m.measure,
    CAST(coalesce(sum(value) FILTER (f.measure = m.measure), 0) AS DECIMAL(20, 4)) AS total
FROM {{past_year_cohort_facts}} f, {{measure_order}} m
GROUP BY ALL
