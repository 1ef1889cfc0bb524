SELECT engagement_id, contact_id, meeting_type, tour_time, earliest_time, created_at AS create_time, email
FROM (
    SELECT engagement_id, meeting_type, max(start_time) AS tour_time, min(start_time) AS earliest_time
    FROM {{tour_and_call_meetings}}
    GROUP BY ALL
)
JOIN meeting_contacts USING (engagement_id)
JOIN contacts USING (contact_id)
JOIN engagements ON id = engagement_id
