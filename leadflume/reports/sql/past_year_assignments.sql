-- The contacts assigned to reps in the year before the reporting day, with no product or city selected.
SELECT * FROM isr_summary
WHERE first_task_create_date BETWEEN DATE '2024-02-13' AND DATE '2025-02-12'
    AND product IS NOT NULL AND city IS NOT NULL
