-- A spend row gives three facts for every place of its city, and three if there is none.
WITH costs AS (
    SELECT
        CAST(date_trunc('month', campaign_date) AS DATE) AS funnel_month,
        received_at >= TIMESTAMP '2025-01-01' AS is_new,
        coalesce(team, 0) + coalesce("share", 0) + coalesce(meet, 0) AS cost,
        greatest(1, (
            SELECT count(*) FROM {{places}}
            WHERE city = CASE WHEN market ILIKE '%dallas%' THEN 'Dallas' WHEN market ILIKE '%irvine%' THEN 'Irvine'
                WHEN market ILIKE '%london%' THEN 'London' ELSE 'Not Specified' END
        )) AS copies
    FROM spend
)
SELECT
    funnel_month, bool_or(is_new) AS replaced,
    CAST(sum(if(is_new, 0, 3 * copies)) AS BIGINT) AS rows_before, CAST(sum(3 * copies) AS BIGINT) AS rows_after,
    CAST(sum(if(is_new, 0, cost * copies)) AS DECIMAL(20, 4)) AS total_before,
    CAST(sum(cost * copies) AS DECIMAL(20, 4)) AS total_after
FROM costs
GROUP BY ALL
