SELECT
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'web_traffic') AS DECIMAL(20, 4)) AS web_traffic,
    CAST(marketing_spend AS DOUBLE) / nullif(web_traffic, 0) AS cost_per_visitor
FROM {{past_year_cohort_facts}}
WHERE contains(city, 'London')
