SELECT
    cohort_quarter,
    CAST(list_position(['web_traffic', 'leads', 'opptys', 'tour_scheduled', 'won'], stage) AS INTEGER) AS stage_order,
    stage, total,
    CAST(total AS DOUBLE) / nullif(lag(total) OVER (PARTITION BY cohort_quarter ORDER BY stage_order), 0) AS conversion
FROM (
    SELECT cohort_quarter, measure AS stage, CAST(sum(value) AS DECIMAL(20, 4)) AS total
    FROM {{fact_funnel}}
    GROUP BY ALL
)
WHERE stage_order > 0
