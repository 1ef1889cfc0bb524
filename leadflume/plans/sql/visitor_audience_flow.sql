WITH seen AS (
    SELECT DISTINCT CAST(date_trunc('month', dau_date) AS DATE) AS "month", city, anonymous_id FROM visits
    WHERE anonymous_id IS NOT NULL AND dau_date <= DATE '2025-02-12' AND city IN (SELECT city FROM {{places}})
), compared AS (
    SELECT
        *, date_diff('month', lag("month") OVER in_city, "month") AS months_away,
        date_diff('month', "month", lead("month") OVER in_city) AS months_to_next,
        count(*) OVER (PARTITION BY anonymous_id, "month") AS cities
    FROM seen WINDOW in_city AS (PARTITION BY anonymous_id, city ORDER BY "month")
), standings AS (
    SELECT "month", city, true AS present, months_away, cities FROM compared
    UNION ALL
    SELECT CAST("month" + INTERVAL 1 MONTH AS DATE), city, false, NULL, NULL FROM compared
    WHERE months_to_next IS DISTINCT FROM 1
)
SELECT
    "month", city, count(*) FILTER (present) AS visitors, count(*) FILTER (present AND months_away IS NULL) AS "new",
    count(*) FILTER (months_away = 1) AS retained, count(*) FILTER (months_away > 1) AS returned,
    count(*) FILTER (cities = 1) AS "exclusive", count(*) FILTER (NOT present) AS lapsed
FROM standings WHERE "month" <= DATE '2025-02-12' GROUP BY ALL
