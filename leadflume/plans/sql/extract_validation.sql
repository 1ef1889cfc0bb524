WITH places AS {{places}}
SELECT
    'geo' AS table_name, 'ambiguous_city' AS rule, count(*) AS checked_rows,
    count(*) FILTER ((SELECT count(*) FROM places p WHERE p.city = geo.city) > 1) AS failed_rows
FROM geo
UNION ALL SELECT 'spend', 'no_date', count(*), count(*) FILTER (campaign_date IS NULL) FROM spend
UNION ALL SELECT 'spend', 'no_amount', count(*), count(*) FILTER (team + "share" + meet IS NULL) FROM spend
UNION ALL
SELECT 'visits', 'no_id_or_date', count(*), count(*) FILTER (anonymous_id IS NULL OR dau_date IS NULL) FROM visits
UNION ALL
SELECT 'visits', 'unknown_city', count(*), count(*) FILTER (NOT EXISTS (FROM places p WHERE p.city = visits.city))
FROM visits
UNION ALL
SELECT 'visits', 'unknown_product', count(*),
    count(*) FILTER (product_orig NOT IN ('Team', 'Share', 'Meet', 'Not Specified'))
FROM visits
UNION ALL
SELECT 'contacts', 'unknown_location', count(*), count(*) FILTER (NOT EXISTS (FROM geo WHERE location_id = location))
FROM contacts
UNION ALL
SELECT 'deals', 'bad_close_date', count(*),
    count(*) FILTER (pipeline_stage = 'Closed Won' AND (close_date IS NULL OR close_date < create_date))
FROM deals
UNION ALL
SELECT 'meetings', 'no_engagement', count(*), count(*) FILTER (engagement_id NOT IN (SELECT id FROM engagements))
FROM meetings
UNION ALL
SELECT 'meeting_contacts', 'no_contact', count(*), count(*) FILTER (contact_id NOT IN (SELECT contact_id FROM contacts))
FROM meeting_contacts
