WITH timed AS (
    SELECT isr_review, time_to_first_completed_task AS taken
    FROM {{past_year_assignments}}
    WHERE isfinite(time_to_first_completed_task)
), boxes AS (
    SELECT
        isr_review, count(*) AS n,
        quantile_cont(taken, 0.25) AS q1, quantile_cont(taken, 0.5) AS median, quantile_cont(taken, 0.75) AS q3
    FROM timed
    GROUP BY ALL
)
SELECT
    isr_review, n, q1, median, q3,
    min(taken) FILTER (inside) AS lower_whisker,
    max(taken) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, taken BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM timed JOIN boxes USING (isr_review)
)
GROUP BY ALL
