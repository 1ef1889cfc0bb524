WITH delays AS (
    SELECT table_name, CAST(greatest(CAST(received_at AS DATE) - day, 0) AS INTEGER) AS days_late
    FROM (
        SELECT 'spend' AS table_name, received_at, campaign_date AS day FROM spend
        UNION ALL SELECT 'visits', received_at, dau_date FROM visits
    )
    WHERE day IS NOT NULL
)
SELECT table_name, days_late, count(*) AS row_count, arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS arrived_share FROM delays)
GROUP BY ALL
