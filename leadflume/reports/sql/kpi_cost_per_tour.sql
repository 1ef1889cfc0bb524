SELECT
    CAST(sum(value) FILTER (measure = 'marketing spend') AS DECIMAL(20, 4)) AS marketing_spend,
    CAST(sum(value) FILTER (measure = 'tour_scheduled') AS DECIMAL(20, 4)) AS tour_scheduled,
    CAST(marketing_spend AS DOUBLE) / nullif(tour_scheduled, 0) AS cost_per_tour
FROM {{past_year_event_facts}}
