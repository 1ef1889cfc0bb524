SELECT grain, timespan, leads FROM {{past_year_trends}} WHERE date_basis = 'cohort' AND NOT to_date AND leads > 0
