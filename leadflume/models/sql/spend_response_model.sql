-- Each effect is the simple slope between what the other week's spend leaves unexplained of leads and of this spend.
WITH facts AS (
    SELECT * FROM {{fact_funnel}} WHERE measure IN ('marketing spend', 'leads') AND true_paid = 1
), grid AS (
    SELECT city, DATE '2023-01-09' + 7 * CAST(unnest(range(109)) AS INTEGER) AS monday
    FROM (SELECT DISTINCT city FROM facts WHERE measure = 'marketing spend')
), observations AS (
    SELECT
        g.city, monday,
        CAST(coalesce(sum(value) FILTER (measure = 'leads' AND funnel_week = monday), 0) AS DOUBLE) AS y,
        CAST(coalesce(sum(value) FILTER (measure != 'leads' AND funnel_week = monday), 0) AS DOUBLE) AS u,
        CAST(coalesce(sum(value) FILTER (measure != 'leads' AND funnel_week < monday), 0) AS DOUBLE) AS v
    FROM grid g LEFT JOIN facts f ON f.city = g.city AND funnel_week BETWEEN monday - 7 AND monday
    GROUP BY ALL
), residuals AS (
    SELECT *, u - v * regr_slope(u, v) OVER own AS own_u, v - u * regr_slope(v, u) OVER own AS own_v
    FROM observations
    WINDOW own AS (PARTITION BY city)
), fits AS (
    SELECT
        city, regr_slope(y, own_u) AS same_week_effect, regr_slope(y, own_v) AS prior_week_effect,
        avg(y) - same_week_effect * avg(u) - prior_week_effect * avg(v) AS intercept,
        (same_week_effect * covar_pop(y, u) + prior_week_effect * covar_pop(y, v)) / nullif(var_pop(y), 0) AS r_squared
    FROM residuals
    WHERE isfinite(own_u) AND isfinite(own_v)
    GROUP BY city
    HAVING var_pop(own_u) > 1e-12 * var_pop(u)
)
SELECT city, intercept, same_week_effect, prior_week_effect, r_squared
FROM (SELECT DISTINCT city FROM grid) LEFT JOIN fits USING (city)
