SELECT *, if(title ILIKE '%excited for your tour%', 'Tour', 'Call') AS meeting_type
FROM meetings
WHERE title ILIKE '%excited for your tour%' OR title ILIKE '%learn more about acme%'
