SELECT *, min(dau_date) OVER (PARTITION BY anonymous_id) AS cohort_date FROM visits
