-- Percentages are rounded in whole tenths, so that no tie depends on binary fractions.
WITH trend AS (
    SELECT *,
        (2000 * leads + web_traffic) // nullif(2 * web_traffic, 0) AS visit_tenths,
        (2000 * opptys + leads) // nullif(2 * leads, 0) AS oppty_tenths,
        (2000 * won + leads) // nullif(2 * leads, 0) AS won_tenths
    FROM {{past_year_trends}}
    WHERE date_basis = 'event' AND grain = 'week' AND NOT to_date
)
SELECT
    timespan,
    if(marketing_spend < 0, '-$', '$') || format('{:,}', abs(marketing_spend)) AS marketing_spend,
    web_traffic, leads, opptys, tour_created, tour_scheduled, won,
    if(deal_revenue < 0, '-$', '$') || format('{:,}', abs(deal_revenue)) AS deal_revenue,
    format('{}.{}%', visit_tenths // 10, visit_tenths % 10) AS visit_conversion,
    format('{}.{}%', oppty_tenths // 10, oppty_tenths % 10) AS lead_to_oppty_conversion,
    format('{}.{}%', won_tenths // 10, won_tenths % 10) AS lead_to_won_conversion
FROM trend
