SELECT tile, coalesce(shown, 'n/a') AS text
FROM (
    SELECT
        kpi AS tile,
        CASE WHEN value IS NULL THEN 'no ' || replace(missing_measure, '_', ' ')
            WHEN kpi IN ('visit_to_lead', 'lead_to_tour', 'lead_to_won') THEN format('{:,.1f}%', value)
            ELSE if(value < 0, '-$', '$') || format('{:,.2f}', abs(value)) END AS shown
    FROM {{kpi_scorecard}}
    UNION ALL
    SELECT
        unnest(['customers', 'open_tasks', 'conversion', 'time_to_contact']),
        unnest([
            format('{:,}', customers), format('{:,}', open_tasks),
            format('{:,.1f}%', conversion * 100), format('{:,.1f}', time_to_contact)
        ])
    FROM {{isr_conversion}}
    UNION ALL
    SELECT 'engagements', format('{:,}', engagements) FROM {{isr_engagement_total}}
)
