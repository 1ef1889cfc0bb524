SELECT
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'won') AS DECIMAL(20, 4)) AS won,
    CAST(marketing_spend AS DOUBLE) / nullif(won, 0) AS cost_per_customer
FROM {{past_year_cohort_facts}}
WHERE contains(product_orig, 'Team') AND (contains(city, 'Dallas') OR contains(city, 'London'))
