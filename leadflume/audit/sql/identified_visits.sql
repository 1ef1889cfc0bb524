SELECT * FROM visits WHERE anonymous_id IS NOT NULL AND dau_date IS NOT NULL
