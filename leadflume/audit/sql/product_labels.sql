SELECT
    city, product, format('{:,}', CAST(trunc(leads) AS BIGINT)) AS leads_label,
    format('{}.{}%', tenths // 10, tenths % 10) AS win_label,
    if(dollars < 0, '-$', '$') || format('{:,}', abs(dollars)) AS revenue_label
FROM (
    SELECT *,
        CAST(trunc(deal_revenue) AS BIGINT) AS dollars,
        CAST(20000 * won + 10 * leads AS BIGINT) // nullif(CAST(20 * leads AS BIGINT), 0) AS tenths
    FROM {{product_ratios}}
)
