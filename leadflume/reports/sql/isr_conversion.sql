SELECT
    count(DISTINCT [contact_id]) AS customers,
    count(*) FILTER (isr_review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS converters,
    converters / nullif(customers, 0) AS conversion,
    round_even(10 * avg(time_to_first_engagement) FILTER (isfinite(time_to_first_engagement)), 0) / 10
        AS time_to_contact,
    CAST(coalesce(sum(coalesce(num_tasks, 0) - coalesce(completed_tasks, 0)), 0) AS BIGINT) AS open_tasks
FROM {{past_year_assignments}}
