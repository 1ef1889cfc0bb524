SELECT
    CAST(date_trunc('month', engagement_date) AS DATE) AS timespan, engagement_type,
    CAST(coalesce(sum(engagements), 0) AS BIGINT) AS engagements
FROM isr_detail
WHERE engagement_date BETWEEN DATE '2024-02-13' AND DATE '2025-02-12' AND product IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
