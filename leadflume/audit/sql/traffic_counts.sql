-- Distinct visitors per day, view and cohort, before nulls are filled in.
SELECT dau_date, unit, city, product_orig, true_paid, cohort_date, count(DISTINCT [anonymous_id]) AS visitors, region
FROM (SELECT *, min(dau_date) OVER (PARTITION BY anonymous_id) AS cohort_date FROM visits)
JOIN {{places}} USING (city)
GROUP BY ALL
