SELECT
    cohort_week AS timespan,
    CAST(coalesce(trunc(sum(value) FILTER (measure = 'web_traffic')), 0) AS DOUBLE) AS metric_value
FROM {{past_year_cohort_facts}}
WHERE product = 'Meet'
GROUP BY ALL
