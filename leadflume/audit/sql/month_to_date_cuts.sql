SELECT
    measure, funnel_month, CAST(sum(value) AS DECIMAL(20, 4)) AS total,
    CAST(sum(value) FILTER (funnel_mtd <= 13) AS DECIMAL(20, 4)) AS total_to_date
FROM {{crm_facts}}
GROUP BY ALL
