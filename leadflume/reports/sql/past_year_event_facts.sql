-- The facts of the events that happened in the year before the reporting day.
SELECT * FROM {{fact_funnel}} WHERE funnel_date BETWEEN DATE '2024-02-13' AND DATE '2025-02-12'
