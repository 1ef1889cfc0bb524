SELECT CAST(COLUMNS(*) AS DECIMAL(20, 4))
FROM (
    SELECT replace(measure, ' ', '_') AS measure, value
    FROM {{past_year_cohort_facts}}
    WHERE contains(product_orig, 'Team') AND regexp_matches(city, 'Dallas|London')
) PIVOT (sum(value) FOR measure IN (
    'marketing_spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won', 'deal_revenue'
))
