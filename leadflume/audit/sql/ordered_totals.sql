SELECT stage_order, measure AS stage, CAST(sum(value) AS DECIMAL(20, 4)) AS total
FROM {{past_year_cohort_facts}} JOIN {{measure_order}} USING (measure)
GROUP BY ALL
