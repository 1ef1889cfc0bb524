WITH totals AS (
    SELECT true AS is_rate, measure, sum(value) AS total FROM {{past_year_event_facts}} GROUP BY ALL
    UNION ALL
    SELECT false, measure, sum(value) FROM {{past_year_cohort_facts}} GROUP BY ALL
), kpis(kpi, numerator, denominator, danger_to, warning_to, success_from, success_to) AS (
    VALUES
        ('visit_to_lead', 'leads', 'web_traffic', 2, 4, 5, 15),
        ('lead_to_tour', 'tour_scheduled', 'leads', 15, 30, 30, 100),
        ('lead_to_won', 'won', 'leads', 5, 15, 15, 25),
        ('cost_per_visitor', 'marketing spend', 'web_traffic', NULL, NULL, NULL, NULL),
        ('cost_per_lead', 'marketing spend', 'leads', NULL, NULL, NULL, NULL),
        ('cost_per_tour', 'marketing spend', 'tour_scheduled', NULL, NULL, NULL, NULL),
        ('cost_per_customer', 'marketing spend', 'won', NULL, NULL, NULL, NULL),
        ('roas', 'deal_revenue', 'marketing spend', NULL, NULL, NULL, NULL)
)
SELECT
    kpi,
    CASE WHEN danger_to IS NULL THEN CAST(n.total AS DOUBLE) / nullif(d.total, 0)
        ELSE round_even(CAST(n.total * 10000000 AS DOUBLE) / nullif(d.total * 10000, 0), 0) / 10 END AS value,
    CASE WHEN d.total IS NULL AND (n.total IS NOT NULL OR kpi IN ('roas', 'visit_to_lead')) THEN denominator
        WHEN n.total IS NULL THEN numerator END AS missing_measure,
    CASE WHEN value BETWEEN success_from AND success_to THEN 'success'
        WHEN value BETWEEN danger_to AND warning_to THEN 'warning'
        WHEN value BETWEEN 0 AND danger_to THEN 'danger' END AS band
FROM kpis
LEFT JOIN totals n ON n.measure = numerator AND n.is_rate = (danger_to IS NOT NULL)
LEFT JOIN totals d ON d.measure = denominator AND d.is_rate = (danger_to IS NOT NULL)
