WITH costs AS (
    SELECT
        CAST(date_trunc('quarter', campaign_date) AS DATE) AS quarter_start, lower(trim(campaign, ' ')) AS campaign,
        CAST(sum(coalesce(team, 0) + coalesce("share", 0) + coalesce(meet, 0)) AS DECIMAL(20, 4)) AS cost
    FROM spend
    GROUP BY 1, 2
), results AS (
    SELECT
        CAST(date_trunc('quarter', visit_start_time) AS DATE) AS quarter_start, lower(trim(campaign, ' ')) AS campaign,
        count(DISTINCT visit_id) AS session_count,
        count(DISTINCT visit_id) FILTER (split_part(page_path, '?', 1) = '/thank-you') AS bookings
    FROM sessions LEFT JOIN hits USING (visit_id)
    GROUP BY 1, 2
)
SELECT
    quarter_start,
    CAST(row_number() OVER (PARTITION BY quarter_start ORDER BY bookings DESC, cost, campaign) AS INTEGER) AS place,
    campaign, cost, session_count, bookings, CAST(cost AS DOUBLE) / bookings AS cost_per_booking
FROM costs JOIN results USING (quarter_start, campaign)
WHERE cost > 0 AND bookings > 0
QUALIFY place <= 10
