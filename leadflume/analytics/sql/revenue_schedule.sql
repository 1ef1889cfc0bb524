WITH contracts AS (
    SELECT *,
        coalesce(lease_term, CASE WHEN product ILIKE '%team%' THEN 12 WHEN product ILIKE '%share%' THEN 3 END) AS term
    FROM deals
    WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
        AND close_date IS NOT NULL AND monthly_amount IS NOT NULL
)
SELECT
    CAST(date_trunc('month', close_date) + to_months(elapsed) AS DATE) AS revenue_month,
    coalesce(city, 'Not Specified') AS city, count(*) AS running_deals,
    CAST(sum(monthly_amount) AS DECIMAL(20, 4)) AS revenue,
    CAST(sum(if(elapsed = 0, monthly_amount, 0)) AS DECIMAL(20, 4)) AS starting_revenue,
    CAST(sum(if(elapsed = term - 1, monthly_amount, 0)) AS DECIMAL(20, 4)) AS expiring_revenue
FROM (SELECT *, unnest(range(term)) AS elapsed FROM contracts)
GROUP BY 1, 2
