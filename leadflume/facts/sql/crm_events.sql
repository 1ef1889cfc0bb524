-- One row per lead, opportunity, tour moment, win and contract that marketing brought in.
WITH leads AS (
    SELECT c.*, g.unit, g.city, g.region, c.create_date AS cohort_date
    FROM contacts c LEFT JOIN geo g ON g.location_id = c.location
    WHERE acquisition_channel = 'Marketing'
), tours AS (
    SELECT l.*, t.tour_time, t.create_time
    FROM leads l JOIN {{tours_and_calls}} t USING (contact_id)
    WHERE t.meeting_type = 'Tour'
), opportunities AS (
    SELECT *, contact_create_date AS cohort_date FROM deals WHERE acquisition_channel = 'Marketing'
), wins AS (
    SELECT *, CASE WHEN product ILIKE '%team%' THEN 12 WHEN product ILIKE '%share%' THEN 3 END AS default_term
    FROM opportunities WHERE pipeline_stage = 'Closed Won'
)
SELECT
    measure, funnel_date, cohort_date, CAST(digital_channel = 'Paid' AS INTEGER) AS true_paid, unit, city, region,
    replace(product, 'Acme ', '') AS product_orig, product AS stated_product, location, acquisition_source,
    CAST(CASE WHEN measure != 'deal_revenue' THEN 1
        ELSE coalesce(monthly_amount * coalesce(lease_term, default_term), 0) END AS DECIMAL(20, 4)) AS amount
FROM (
    SELECT *, 'leads' AS measure, create_date AS funnel_date FROM leads
    UNION ALL BY NAME SELECT *, 'opptys' AS measure, create_date AS funnel_date FROM opportunities
    UNION ALL BY NAME SELECT *, 'tour_created' AS measure, CAST(create_time AS DATE) AS funnel_date FROM tours
    UNION ALL BY NAME SELECT *, 'tour_scheduled' AS measure, CAST(tour_time AS DATE) AS funnel_date FROM tours
    UNION ALL BY NAME SELECT *, 'won' AS measure, close_date AS funnel_date FROM wins
    UNION ALL BY NAME SELECT *, 'deal_revenue' AS measure, close_date AS funnel_date FROM wins
)
