SELECT date_basis, measure, CAST(sum(value) AS DECIMAL(20, 4)) AS total
FROM (SELECT *, unnest(['cohort', 'event']) AS date_basis, unnest([cohort_date, funnel_date]) AS day FROM {{crm_facts}})
WHERE day BETWEEN DATE '2024-02-13' AND DATE '2025-02-12'
GROUP BY ALL
