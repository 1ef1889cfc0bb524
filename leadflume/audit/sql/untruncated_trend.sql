SELECT timespan, CAST(COLUMNS(* EXCLUDE (timespan)) AS DECIMAL(20, 4))
FROM (SELECT cohort_month AS timespan, replace(measure, ' ', '_') AS measure, value FROM {{past_year_cohort_facts}})
PIVOT (sum(value) FOR measure IN (
    'marketing_spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won', 'deal_revenue'
))
