SELECT market, count(*) AS row_count, city
FROM spend s
JOIN (SELECT DISTINCT market AS known_market, city FROM {{spend_with_region}})
    ON market IS NOT DISTINCT FROM known_market
GROUP BY ALL
