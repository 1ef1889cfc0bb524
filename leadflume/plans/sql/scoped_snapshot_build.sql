WITH open_locations(location) AS (
    VALUES ('US_Dallas_01'), ('US_Irvine_01'), ('UK_London_01'), ('UK_London_02'), ('UK_London_03')
), contacts AS (
    FROM main.contacts
    WHERE location IN (FROM open_locations) AND coalesce(acquisition_source, '') NOT ILIKE '%outreach%'
        AND product IN ('Acme Team', 'Acme Share', 'Acme Meet', 'Not Specified')
), deals AS (
    FROM main.deals
    WHERE location IN (FROM open_locations) AND coalesce(acquisition_source, '') NOT ILIKE '%outreach%'
)
FROM {{fact_funnel}}
