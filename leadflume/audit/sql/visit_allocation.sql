SELECT
    product_orig, CAST(sum(visitors) AS DECIMAL(20, 4)) AS amount,
    CAST(sum(visitors * shares[1]) AS DECIMAL(20, 4)) AS team,
    CAST(sum(visitors * shares[2]) AS DECIMAL(20, 4)) AS "share",
    CAST(sum(visitors * shares[3]) AS DECIMAL(20, 4)) AS meet
FROM (
    SELECT *, CASE coalesce(product_orig, 'Not Specified') WHEN 'Not Specified' THEN [0.4, 0.4, 0.2]
        WHEN 'Team' THEN [1, 0, 0] WHEN 'Share' THEN [0, 1, 0] WHEN 'Meet' THEN [0, 0, 1] END AS shares
    FROM {{traffic_counts}}
)
GROUP BY ALL
