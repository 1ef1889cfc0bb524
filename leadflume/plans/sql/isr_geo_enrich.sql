SELECT
    table_name, activity_date, contact_id, engagement_type, engagements, product, location,
    a.city AS stated_city, g.city AS geo_city, g.unit AS geo_unit
FROM (
    SELECT *, 'isr_summary' AS table_name, first_task_create_date AS activity_date FROM isr_summary
    UNION ALL BY NAME
    SELECT *, 'isr_detail' AS table_name, engagement_date AS activity_date FROM isr_detail
) a
LEFT JOIN geo g ON g.location_id = a.location
