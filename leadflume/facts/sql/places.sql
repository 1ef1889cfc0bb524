-- The distinct, complete places of the geography.
SELECT DISTINCT city, country, region
FROM geo
WHERE city IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL
