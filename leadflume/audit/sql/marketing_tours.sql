SELECT contact_id, create_date, create_time, tour_time
FROM contacts JOIN {{tours_and_calls}} USING (contact_id)
WHERE acquisition_channel = 'Marketing' AND meeting_type = 'Tour'
