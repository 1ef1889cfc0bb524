-- The facts of the cohorts that were acquired in the year before the reporting day.
SELECT * FROM {{fact_funnel}} WHERE cohort_date BETWEEN DATE '2024-02-13' AND DATE '2025-02-12'
