SELECT
    contact_id, meeting_type, created_at AS create_time, max(start_time) AS tour_time, min(start_time) AS earliest_time
FROM {{tour_and_call_meetings}}
JOIN meeting_contacts USING (engagement_id)
JOIN engagements ON id = engagement_id
GROUP BY ALL
