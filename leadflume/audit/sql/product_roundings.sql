SELECT
    city, product, leads, CAST(trunc(leads) AS BIGINT) AS whole_leads,
    CAST(trunc(ln(nullif(leads, 0))) AS BIGINT) AS log_width,
    round_even(CAST(won * 10000000 AS DOUBLE) / nullif(leads * 10000, 0), 0) / 10 AS win_percent
FROM {{product_ratios}}
