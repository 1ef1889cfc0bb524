SELECT
    CAST(sum(value) FILTER (measure = 'won') AS DECIMAL(20, 4)) AS won,
    CAST(sum(value) FILTER (measure = 'leads') AS DECIMAL(20, 4)) AS leads,
    round_even(CAST(won * 10000000 AS DOUBLE) / nullif(leads * 10000, 0), 0) / 10 AS lead_to_won
FROM {{past_year_event_facts}}
WHERE contains(product_orig, 'Share')
