SELECT
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    CAST(marketing_spend AS DOUBLE) / nullif(leads, 0) AS cost_per_lead
FROM {{past_year_cohort_facts}}
WHERE product IN ('Team', 'Share')
