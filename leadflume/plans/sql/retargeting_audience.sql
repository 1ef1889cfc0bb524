WITH recent AS (FROM visits WHERE dau_date BETWEEN DATE '2025-02-12' - 89 AND DATE '2025-02-12')
SELECT anonymous_id FROM recent WHERE product_orig = 'Team' AND anonymous_id != '00000000-00000000'
INTERSECT SELECT anonymous_id FROM recent WHERE true_paid = 1
EXCEPT SELECT anonymous_id FROM recent WHERE dau_date > DATE '2025-02-12' - 28
