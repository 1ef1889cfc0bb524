SELECT
    c.contact_id, c.email, c.service_interest, c.location_interest,
    CASE WHEN contains(lower(m.title), 'excited for your tour') THEN 'Tour' ELSE 'Call' END AS meeting_type,
    c.analytics_source, max(m.start_time) AS tour_time, e.created_at AS create_time
FROM contacts c
JOIN meeting_contacts USING (contact_id)
JOIN meetings m USING (engagement_id)
JOIN engagements e ON e.id = engagement_id
WHERE contains(lower(m.title), 'excited for your tour') OR contains(lower(m.title), 'learn more about acme')
GROUP BY ALL
