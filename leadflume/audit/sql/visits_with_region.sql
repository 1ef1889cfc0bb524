SELECT visits.*, region FROM visits JOIN (SELECT DISTINCT city, region FROM {{places}}) USING (city)
