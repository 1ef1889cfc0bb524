SELECT isr_review, count(*) AS n FROM {{past_year_assignments}} WHERE isr_review IS NOT NULL GROUP BY ALL
