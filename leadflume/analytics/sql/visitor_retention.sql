WITH seen AS (
    SELECT
        anonymous_id, CAST(date_trunc('week', dau_date) AS DATE) AS visit_week,
        CAST(date_trunc('week', min(dau_date) OVER (PARTITION BY anonymous_id)) AS DATE) AS cohort_week
    FROM visits
    WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT anonymous_id) AS cohort_size FROM seen GROUP BY ALL
)
SELECT
    cohort_week, CAST((visit_week - cohort_week) // 7 AS INTEGER) AS weeks_since,
    count(DISTINCT anonymous_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM seen JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
