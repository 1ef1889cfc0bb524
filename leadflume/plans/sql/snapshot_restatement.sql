WITH earlier AS (
    WITH spend AS (FROM main.spend WHERE (received_at >= DATE '2025-01-01') IS NOT TRUE),
        visits AS (FROM main.visits WHERE (received_at >= DATE '2025-01-01') IS NOT TRUE),
        contacts AS (FROM main.contacts WHERE (create_date >= DATE '2025-01-01') IS NOT TRUE),
        deals AS (FROM main.deals WHERE (create_date >= DATE '2025-01-01') IS NOT TRUE),
        engagements AS (FROM main.engagements WHERE (created_at >= DATE '2025-01-01') IS NOT TRUE)
    FROM {{fact_funnel}}
)
SELECT * EXCLUDE (later), count(*) FILTER (NOT later) AS copies_before, count(*) FILTER (later) AS copies_after
FROM (SELECT *, false AS later FROM earlier UNION ALL SELECT *, true FROM {{fact_funnel}})
GROUP BY ALL HAVING copies_before != copies_after
