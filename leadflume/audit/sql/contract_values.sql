SELECT
    deal_id, monthly_amount,
    coalesce(lease_term, CASE WHEN product ILIKE '%team%' THEN 12 WHEN product ILIKE '%share%' THEN 3 END) AS term_used,
    CAST(coalesce(monthly_amount * term_used, 0) AS DECIMAL(20, 4)) AS contract_value
FROM deals
