SELECT s.*, region
FROM (
    SELECT *, CASE WHEN market ILIKE '%dallas%' THEN 'Dallas' WHEN market ILIKE '%irvine%' THEN 'Irvine'
        WHEN market ILIKE '%london%' THEN 'London' ELSE 'Not Specified' END AS city
    FROM spend
) s
LEFT JOIN {{places}} USING (city)
