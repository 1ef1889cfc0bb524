WITH daily AS (
    SELECT measure, city, funnel_date, sum(value) AS value FROM {{fact_funnel}}
    WHERE measure NOT IN ('marketing spend', 'deal_revenue') GROUP BY ALL
), days AS (
    SELECT DISTINCT measure, city, funnel_date + 7 * CAST(weeks AS INTEGER) AS report_date
    FROM daily, range(9) AS ahead(weeks) WHERE report_date <= DATE '2025-02-12'
), histories AS (
    SELECT d.*, list(CAST(coalesce(value, 0) AS DECIMAL(18, 6)) ORDER BY weeks) AS totals
    FROM days d CROSS JOIN range(9) AS back(weeks) LEFT JOIN daily t
        ON t.measure = d.measure AND t.city = d.city AND t.funnel_date = report_date - 7 * CAST(weeks AS INTEGER)
    GROUP BY ALL
), centred AS (
    SELECT *, CAST(list_sum(list_sort(totals[2:])[4:5]) * 0.5 AS DECIMAL(18, 6)) AS middle FROM histories
), judged AS (
    SELECT *, CAST(totals[1] - middle AS DECIMAL(19, 6)) AS excess,
        list_sum(list_sort([abs(earlier - middle) FOR earlier IN totals[2:]])[4:5]) * 0.5 AS distance
    FROM centred WHERE middle > 0
)
SELECT measure, city, report_date, CAST(totals[1] AS DECIMAL(20, 4)) AS total, CAST(middle AS DOUBLE) AS expected,
    CAST(distance AS DOUBLE) AS spread, excess / greatest(spread, sqrt(expected)) AS score
FROM judged WHERE abs(excess) > 4 * distance AND excess * excess > 16 * middle
