WITH seen AS (
    SELECT DISTINCT anonymous_id, dau_date FROM visits WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(dau_date), max(dau_date), INTERVAL 1 DAY)) AS DATE) AS report_date FROM seen
)
SELECT
    report_date,
    count(DISTINCT anonymous_id) FILTER (dau_date = report_date) AS visitors_1d,
    count(DISTINCT anonymous_id) FILTER (dau_date > report_date - 7) AS visitors_7d,
    count(DISTINCT anonymous_id) AS visitors_28d,
    visitors_1d / nullif(visitors_28d, 0) AS stickiness
FROM calendar LEFT JOIN seen ON dau_date BETWEEN report_date - 27 AND report_date
GROUP BY report_date
