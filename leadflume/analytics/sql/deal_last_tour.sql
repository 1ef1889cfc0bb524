SELECT
    d.deal_id, d.contact_id, d.close_date, count(tour_time) AS tours_before, max(tour_time) AS last_tour_time,
    CAST(d.close_date - CAST(last_tour_time AS DATE) AS INTEGER) AS days_to_close
FROM (
    SELECT DISTINCT deal_id, contact_id, close_date
    FROM deals WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
) d
LEFT JOIN {{tours_and_calls}} t
    ON t.contact_id = d.contact_id AND meeting_type = 'Tour' AND CAST(tour_time AS DATE) <= d.close_date
GROUP BY d.deal_id, d.contact_id, d.close_date
