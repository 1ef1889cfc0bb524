WITH windows(grain, current_start, previous_start, length) AS (
    VALUES
        ('week', DATE '2025-02-10', DATE '2025-02-03', 4),
        ('month', DATE '2025-02-01', DATE '2025-01-01', 13),
        ('quarter', DATE '2025-01-01', DATE '2024-10-01', 44)
)
SELECT
    grain, measure, city,
    CAST(coalesce(sum(value) FILTER (funnel_date >= current_start), 0) AS DECIMAL(20, 4)) AS current_total,
    CAST(coalesce(sum(value) FILTER (funnel_date < current_start), 0) AS DECIMAL(20, 4)) AS previous_total,
    CAST(current_total - previous_total AS DOUBLE) / nullif(previous_total, 0) AS relative_change
FROM {{fact_funnel}}
JOIN windows
    ON funnel_date - current_start BETWEEN 0 AND length - 1 OR funnel_date - previous_start BETWEEN 0 AND length - 1
GROUP BY grain, measure, city
