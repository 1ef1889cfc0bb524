WITH totals AS (
    SELECT measure AS stage, CAST(sum(value) AS DECIMAL(20, 4)) AS total
    FROM {{past_year_event_facts}}
    WHERE contains(product_orig, 'Team') AND (contains(city, 'Dallas') OR contains(city, 'London'))
    GROUP BY ALL
), funnel AS (
    SELECT
        CAST(list_position(['web_traffic', 'leads', 'opptys', 'tour_created', 'won'], stage) AS INTEGER) AS stage_order,
        stage, total,
        CAST(trunc(ln(CASE WHEN total > 0 THEN total END)) AS BIGINT) AS log_width,
        CAST(total AS DOUBLE) / nullif(lag(total) OVER (ORDER BY stage_order), 0) AS conversion
    FROM totals
    WHERE stage_order > 0
)
SELECT *, concat_ws(' ', format('{:,.0f}', CAST(total AS DOUBLE)), format('({:,.1f}%)', conversion * 100)) AS label
FROM funnel
