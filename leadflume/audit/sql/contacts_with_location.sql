SELECT contact_id, location, unit, city, region FROM contacts LEFT JOIN geo ON location_id = location
