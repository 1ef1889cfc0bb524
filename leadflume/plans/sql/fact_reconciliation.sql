WITH sources AS (
    SELECT measure, sum(amount) AS amount
    FROM (
        SELECT measure, amount FROM {{crm_events}}
        UNION ALL SELECT 'web_traffic', visitors FROM {{traffic_counts}}
        UNION ALL SELECT 'marketing spend', unnest([team, "share", meet]) FROM spend
        UNION ALL SELECT unnest(['marketing spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled',
            'won', 'deal_revenue']), 0
    )
    GROUP BY ALL
)
SELECT
    measure, count(product) AS fact_rows, count(product) - count(value) AS null_value_rows,
    CAST(amount AS DECIMAL(20, 4)) AS source_total,
    CAST(coalesce(sum(value), 0) AS DECIMAL(20, 4)) AS fact_total,
    CAST(coalesce(sum(value) FILTER (funnel_date IS NULL OR cohort_date IS NULL), 0) AS DECIMAL(20, 4))
        AS undated_total,
    CAST(source_total - fact_total AS DECIMAL(20, 4)) AS unallocated
FROM sources LEFT JOIN {{fact_funnel}} USING (measure)
GROUP BY measure, amount
