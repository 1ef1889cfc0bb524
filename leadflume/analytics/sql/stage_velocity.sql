SELECT
    CAST(date_trunc('quarter', cohort_date) AS DATE) AS cohort_quarter, measure, count(*) AS n,
    avg(waited) AS mean_days,
    quantile_cont(waited, 0.5) AS median_days, quantile_cont(waited, 0.9) AS p90_days
FROM (SELECT *, CAST(funnel_date - cohort_date AS DOUBLE) AS waited FROM {{crm_events}})
WHERE measure IN ('opptys', 'tour_created', 'tour_scheduled', 'won') AND waited >= 0
GROUP BY ALL
