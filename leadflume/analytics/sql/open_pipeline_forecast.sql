WITH book AS (
    SELECT *, row_number() OVER () AS line,
        CASE WHEN product ILIKE '%team%' THEN 'Team' WHEN product ILIKE '%meet%' THEN 'Meet'
            WHEN product ILIKE '%share%' THEN 'Share' ELSE 'Not Specified' END AS product_group,
        CASE WHEN product ILIKE '%team%' THEN 12 WHEN product ILIKE '%share%' THEN 3 END AS default_term,
        CAST(coalesce(monthly_amount * coalesce(lease_term, default_term), 0) AS DECIMAL(20, 4)) AS amount,
        CAST(DATE '2025-02-12' - create_date AS INTEGER) AS age_days,
        if(pipeline_stage IN ('Closed Won', 'Closed Lost'), close_date, DATE '9999-12-31') AS open_before
    FROM deals WHERE acquisition_channel = 'Marketing' AND create_date IS NOT NULL
), compared AS (
    SELECT d.line, d.deal_id, d.product_group, d.age_days, d.amount, count(p.line) AS peers,
        count(*) FILTER (
            p.pipeline_stage = 'Closed Won' AND p.close_date - (p.create_date + d.age_days) BETWEEN 1 AND 90
        ) AS peer_wins
    FROM book d LEFT JOIN book p ON p.product_group = d.product_group
        AND p.create_date + d.age_days < p.open_before AND p.create_date + d.age_days <= DATE '2024-11-14'
    WHERE d.age_days >= 0 AND d.open_before > DATE '2025-02-12'
    GROUP BY ALL
)
SELECT deal_id, product_group, age_days, peers, peer_wins, peer_wins / nullif(peers, 0) AS win_chance, amount,
    amount * win_chance AS expected_revenue
FROM compared
