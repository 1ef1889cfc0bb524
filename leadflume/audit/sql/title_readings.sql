SELECT title, count(*) AS row_count, meeting_type
FROM meetings LEFT JOIN (SELECT DISTINCT title, meeting_type FROM {{tour_and_call_meetings}}) USING (title)
GROUP BY ALL
