-- The past year's trend for each date basis and grain, over whole periods and over periods to date.
WITH dated AS (
    SELECT measure, value, unnest(['cohort', 'event']) AS date_basis, unnest([cohort_date, funnel_date]) AS day
    FROM {{fact_funnel}}
), totals AS (
    SELECT
        date_basis, grain, to_date, CAST(date_trunc(grain, day) AS DATE) AS timespan, measure,
        CAST(trunc(sum(value)) AS BIGINT) AS total
    FROM dated,
        (VALUES ('week', 4), ('month', 13), ('quarter', 44)) AS grains(grain, days_reached),
        (VALUES (false), (true)) AS cuts(to_date)
    WHERE day BETWEEN DATE '2024-02-13' AND DATE '2025-02-12' AND (NOT to_date OR day - timespan < days_reached)
    GROUP BY ALL
), wide AS (
    SELECT
        date_basis, to_date, grain, timespan,
        coalesce(max(total) FILTER (measure = 'marketing spend'), 0) AS marketing_spend,
        coalesce(max(total) FILTER (measure = 'web_traffic'), 0) AS web_traffic,
        coalesce(max(total) FILTER (measure = 'leads'), 0) AS leads,
        coalesce(max(total) FILTER (measure = 'opptys'), 0) AS opptys,
        coalesce(max(total) FILTER (measure = 'tour_created'), 0) AS tour_created,
        coalesce(max(total) FILTER (measure = 'tour_scheduled'), 0) AS tour_scheduled,
        coalesce(max(total) FILTER (measure = 'won'), 0) AS won,
        coalesce(max(total) FILTER (measure = 'deal_revenue'), 0) AS deal_revenue
    FROM totals
    GROUP BY ALL
)
SELECT *,
    leads / nullif(web_traffic, 0) AS visit_conversion,
    opptys / nullif(leads, 0) AS lead_to_oppty_conversion,
    won / nullif(leads, 0) AS lead_to_won_conversion
FROM wide
