SELECT * FROM {{past_year_assignments}}
WHERE contains(product, 'Team') AND (contains(city, 'Dallas') OR contains(city, 'London'))
