SELECT
    product_orig, CAST(count(*) AS DECIMAL(20, 4)) AS amount,
    CAST(sum(CASE credit WHEN 'Team' THEN 1 WHEN 'Not Specified' THEN 0.4 ELSE 0 END) AS DECIMAL(20, 4)) AS team,
    CAST(sum(CASE credit WHEN 'Share' THEN 1 WHEN 'Not Specified' THEN 0.4 ELSE 0 END) AS DECIMAL(20, 4)) AS "share",
    CAST(sum(CASE credit WHEN 'Meet' THEN 1 WHEN 'Not Specified' THEN 0.2 ELSE 0 END) AS DECIMAL(20, 4)) AS meet
FROM {{lead_events}}
GROUP BY ALL
