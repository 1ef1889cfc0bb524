SELECT
    date_basis, grain, CAST(date_trunc(grain, day) AS DATE) AS timespan, measure, city, product,
    CAST(coalesce(sum(value), 0) AS DECIMAL(20, 4)) AS total
FROM (
    SELECT *, unnest(['cohort', 'event']) AS date_basis, unnest([cohort_date, funnel_date]) AS day
    FROM {{fact_funnel}}
), (VALUES ('week'), ('month'), ('quarter')) AS grains(grain)
WHERE day IS NOT NULL
GROUP BY date_basis, grain, timespan, measure, CUBE (city, product)
