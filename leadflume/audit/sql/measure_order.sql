-- The eight measures from spend to revenue.
SELECT
    CAST(unnest(range(1, 9)) AS INTEGER) AS stage_order,
    unnest([
        'marketing spend', 'web_traffic', 'leads', 'opptys', 'tour_created', 'tour_scheduled', 'won', 'deal_revenue'
    ]) AS measure
