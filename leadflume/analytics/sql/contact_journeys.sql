WITH tours AS (
    SELECT * FROM {{tours_and_calls}} WHERE meeting_type = 'Tour'
), wins AS (
    SELECT * FROM deals WHERE pipeline_stage = 'Closed Won'
)
SELECT *,
    CASE WHEN contact_id IN (SELECT contact_id FROM wins) THEN 'won' WHEN tour_count > 0 THEN 'tour_scheduled'
        WHEN deal_count > 0 THEN 'opptys' ELSE 'leads' END AS furthest_stage
FROM (
    SELECT
        contact_id,
        (SELECT min(dau_date) FROM visits v WHERE v.anonymous_id = nullif(c.anonymous_id, '00000000-00000000'))
            AS first_visit_date,
        create_date AS lead_date,
        (SELECT min(d.create_date) FROM deals d WHERE d.contact_id = c.contact_id) AS first_deal_date,
        (SELECT CAST(min(tour_time) AS DATE) FROM tours t WHERE t.contact_id = c.contact_id) AS first_tour_date,
        (SELECT min(close_date) FROM wins w WHERE w.contact_id = c.contact_id) AS first_won_date,
        (SELECT count(DISTINCT deal_id) FROM deals d WHERE d.contact_id = c.contact_id) AS deal_count,
        (SELECT count(*) FROM tours t WHERE t.contact_id = c.contact_id) AS tour_count
    FROM contacts c
    WHERE acquisition_channel = 'Marketing'
)
