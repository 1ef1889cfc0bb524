WITH results AS (
    SELECT 'funnel_stages' AS report, to_json(r) AS result FROM {{funnel_stages}} r
    UNION ALL SELECT 'trend_table', to_json(r) FROM {{trend_table}} r
    UNION ALL SELECT 'kpi_scorecard', to_json(r) FROM {{kpi_scorecard}} r
    UNION ALL SELECT 'isr_conversion', to_json(r) FROM {{isr_conversion}} r
    UNION ALL SELECT 'isr_engagement_total', to_json(r) FROM {{isr_engagement_total}} r
    UNION ALL SELECT 'isr_engagement_trend', to_json(r) FROM {{isr_engagement_trend}} r
    UNION ALL SELECT 'isr_task_time_distribution', to_json(r) FROM {{isr_task_time_distribution}} r
    UNION ALL SELECT 'isr_resolution_counts', to_json(r) FROM {{isr_resolution_counts}} r
)
SELECT
    report, CAST(result ->> 'timespan' AS DATE) AS timespan,
    coalesce(result ->> 'stage', result ->> 'kpi', result ->> 'engagement_type', result ->> 'isr_review') AS item,
    metric, CAST(result ->> metric AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(result)) AS metric FROM results)
WHERE metric NOT IN ('timespan', 'stage', 'kpi', 'engagement_type', 'isr_review', 'missing_measure', 'band')
