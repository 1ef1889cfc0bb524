SELECT * EXCLUDE (date_basis, to_date, grain)
FROM {{past_year_trends}}
WHERE date_basis = 'cohort' AND grain = 'month' AND NOT to_date
