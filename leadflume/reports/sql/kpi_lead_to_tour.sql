SELECT
    CAST(sum(value) FILTER (measure = 'tour_scheduled') AS DECIMAL(20, 4)) AS tour_scheduled,
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    round_even(CAST(tour_scheduled * 10000000 AS DOUBLE) / nullif(leads * 10000, 0), 0) / 10 AS lead_to_tour
FROM {{past_year_event_facts}}
WHERE contains(city, 'Dallas') OR contains(city, 'Irvine')
