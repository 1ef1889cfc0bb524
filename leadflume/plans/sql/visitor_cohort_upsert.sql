WITH batches AS (
    SELECT anonymous_id, CAST(date_trunc('quarter', received_at) AS DATE) AS batch, min(dau_date) AS earliest
    FROM visits
    WHERE dau_date IS NOT NULL
    GROUP BY ALL
), replayed AS (
    SELECT *, earliest < min(earliest) OVER earlier AS moved
    FROM batches
    WINDOW earlier AS (PARTITION BY anonymous_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    anonymous_id, min(earliest) AS cohort_date,
    CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week,
    CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month,
    CAST(date_trunc('quarter', cohort_date) AS DATE) AS cohort_quarter,
    min(batch) AS inserted_batch, max(batch) FILTER (moved) AS updated_batch
FROM replayed
GROUP BY anonymous_id
