SELECT
    count(DISTINCT [contact_id]) AS customers,
    CAST(coalesce(sum(num_tasks), 0) - coalesce(sum(completed_tasks), 0) AS BIGINT) AS open_tasks
FROM isr_summary
