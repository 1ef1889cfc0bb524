WITH classes AS (
    SELECT
        CAST(date_trunc('quarter', first_task_create_date) AS DATE) AS quarter_start,
        CASE WHEN waited IS NULL OR waited < 0 OR NOT isfinite(waited) THEN 'unknown' WHEN waited < 1 THEN 'under_1h'
            WHEN waited < 4 THEN 'under_4h' WHEN waited < 24 THEN 'under_24h' ELSE 'slower' END AS speed,
        count(*) AS assigned,
        count(*) FILTER (isr_review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS converters
    FROM (SELECT *, time_to_first_engagement AS waited FROM isr_summary WHERE first_task_create_date IS NOT NULL)
    GROUP BY ALL
)
SELECT *,
    converters / assigned AS conversion,
    converters / assigned / nullif(sum(converters) OVER whole / sum(assigned) OVER whole, 0) AS lift
FROM classes
WINDOW whole AS (PARTITION BY quarter_start)
