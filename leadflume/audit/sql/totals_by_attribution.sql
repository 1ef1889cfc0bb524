SELECT attribution, measure, CAST(sum(value) AS DECIMAL(20, 4)) AS total
FROM (
    SELECT *, unnest(['blended', 'explicit']) AS attribution, unnest([product, product_orig]) AS judged
    FROM {{crm_facts_in_range}}
)
WHERE contains(judged, 'Team') AND regexp_matches(city, 'Dallas|London')
GROUP BY ALL
