SELECT
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    CAST(sum(value) FILTER (measure = 'web_traffic') AS DECIMAL(20, 4)) AS web_traffic,
    round_even(CAST(leads * 10000000 AS DOUBLE) / nullif(web_traffic * 10000, 0), 0) / 10 AS visit_to_lead
FROM {{past_year_event_facts}}
WHERE product = 'Team'
