SELECT
    product_orig, CAST(sum(e.amount) AS DECIMAL(20, 4)) AS amount,
    CAST(sum(round(e.amount * shares[1], 4)) AS DECIMAL(20, 4)) AS team,
    CAST(sum(round(e.amount * shares[2], 4)) AS DECIMAL(20, 4)) AS "share",
    CAST(sum(round(e.amount * shares[3], 4)) AS DECIMAL(20, 4)) AS meet
FROM (
    SELECT *,
        CASE WHEN product_orig = 'Not Specified' THEN [0.4, 0.4, 0.2] WHEN product_orig ILIKE '%team%' THEN [1, 0, 0]
        WHEN product_orig ILIKE '%meet%' THEN [0, 0, 1] WHEN product_orig ILIKE '%share%' THEN [0, 1, 0] END AS shares
    FROM {{crm_events}}
    WHERE measure = 'deal_revenue'
) e
GROUP BY ALL
