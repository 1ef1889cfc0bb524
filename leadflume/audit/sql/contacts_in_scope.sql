SELECT * FROM contacts
WHERE location IN ('US_Dallas_01', 'US_Irvine_01', 'UK_London_01', 'UK_London_02', 'UK_London_03')
    AND product IN ('Acme Team', 'Acme Share', 'Acme Meet', 'Not Specified')
    AND coalesce(acquisition_source, '') NOT ILIKE '%outreach%'
