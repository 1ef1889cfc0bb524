WITH RECURSIVE totals AS (
    SELECT
        funnel_month, city, product,
        coalesce(sum(value) FILTER (measure = 'marketing spend'), 0) AS cost,
        coalesce(sum(value) FILTER (measure = 'web_traffic'), 0) AS traffic
    FROM {{fact_funnel}}
    WHERE funnel_month IS NOT NULL AND true_paid = 1
    GROUP BY ALL
), cities AS (
    SELECT funnel_month, city, sum(cost) AS cost, sum(traffic) FILTER (city != 'Not Specified') AS traffic
    FROM totals GROUP BY ALL
), shortfalls AS (
    -- Times the traffic of all cities, which leaves their proportions as they are.
    SELECT funnel_month, city, sum(cost) OVER month * traffic - cost * sum(traffic) OVER month AS shortfall
    FROM cities WINDOW month AS (PARTITION BY funnel_month) QUALIFY traffic > 0 AND shortfall > 0
), products AS (
    SELECT funnel_month, product, cost AS unplaced FROM totals WHERE city = 'Not Specified' AND cost > 0
), scaled AS (
    SELECT funnel_month, city, product, traffic, shortfall, unplaced, CAST(traffic + 1 AS DOUBLE) AS fitted, 0 AS step
    FROM totals JOIN shortfalls USING (funnel_month, city) JOIN products USING (funnel_month, product)
    UNION ALL
    SELECT
        funnel_month, city, product, traffic, shortfall, unplaced,
        fitted * CASE WHEN step % 2 = 0 THEN shortfall / sum(fitted) OVER (PARTITION BY funnel_month, city)
            ELSE unplaced / sum(fitted) OVER (PARTITION BY funnel_month, product) END,
        step + 1
    FROM scaled WHERE step < 300
), running AS (
    SELECT *, round(CAST(sum(fitted) OVER so_far AS DECIMAL(24, 7)), 4) AS reached
    FROM scaled WHERE step = 300 WINDOW so_far AS (PARTITION BY funnel_month, product ORDER BY city)
)
SELECT
    funnel_month, city, product, CAST(traffic AS DECIMAL(20, 4)) AS paid_traffic, fitted,
    CAST(reached - lag(reached, 1, 0) OVER (PARTITION BY funnel_month, product ORDER BY city) AS DECIMAL(20, 4))
        AS allocated
FROM running
