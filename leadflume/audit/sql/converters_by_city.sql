SELECT city, count(*) FILTER (isr_review IN ('Contacted, Tour Booked', 'Contacted, Closed Won')) AS converters
FROM isr_summary
GROUP BY city
