SELECT
    isr_review,
    round_even(10 * avg(time_to_first_engagement) FILTER (isfinite(time_to_first_engagement)), 0) / 10
        AS time_to_contact
FROM isr_summary
GROUP BY isr_review
