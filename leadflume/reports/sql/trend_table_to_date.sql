SELECT * EXCLUDE (date_basis, to_date) FROM {{past_year_trends}} WHERE date_basis = 'event' AND to_date
