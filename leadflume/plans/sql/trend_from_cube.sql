WITH totals AS (
    SELECT
        cohort_quarter AS timespan, replace(measure, ' ', '_') AS measure, CAST(trunc(sum(value)) AS BIGINT) AS total
    FROM {{fact_funnel}}
    WHERE year(cohort_date) = 2024 AND product = 'Team' AND contains(city, 'London')
    GROUP BY ALL
), wide AS (
    SELECT timespan, coalesce(COLUMNS(* EXCLUDE (timespan)), 0)
    FROM totals PIVOT (max(total) FOR measure IN (
        'marketing_spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won', 'deal_revenue'
    ))
)
SELECT *,
    leads / nullif(web_traffic, 0) AS visit_conversion,
    opptys / nullif(leads, 0) AS lead_to_oppty_conversion,
    won / nullif(leads, 0) AS lead_to_won_conversion
FROM wide
