SELECT
    anonymous_id, min(dau_date) AS cohort_date,
    CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week,
    CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month,
    CAST(date_trunc('quarter', cohort_date) AS DATE) AS cohort_quarter
FROM visits
GROUP BY anonymous_id
