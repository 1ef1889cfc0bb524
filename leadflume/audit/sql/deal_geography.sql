SELECT
    deal_id, coalesce(unit, 'Not Specified') AS unit, coalesce(city, 'Not Specified') AS city,
    coalesce(region, 'Not Specified') AS region
FROM deals
