SELECT
    CAST(list_position(['web_traffic', 'leads', 'opptys', 'tour_scheduled', 'won'], stage) AS INTEGER) AS stage_order,
    stage, total,
    CAST(trunc(ln(CASE WHEN total > 0 THEN total END)) AS BIGINT) AS log_width,
    CAST(total AS DOUBLE) / nullif(lag(total) OVER (ORDER BY stage_order), 0) AS conversion
FROM (SELECT measure AS stage, CAST(sum(value) AS DECIMAL(20, 4)) AS total FROM {{past_year_cohort_facts}} GROUP BY ALL)
WHERE stage_order > 0
