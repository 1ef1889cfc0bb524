WITH visited AS (
    SELECT DISTINCT anonymous_id, dau_date AS day FROM visits
    WHERE anonymous_id != '00000000-00000000' AND dau_date <= DATE '2025-02-12'
), led AS (
    SELECT DISTINCT anonymous_id, contact_id, create_date AS day FROM visited v JOIN contacts USING (anonymous_id)
    WHERE acquisition_channel = 'Marketing' AND create_date BETWEEN v.day AND least(v.day + 90, DATE '2025-02-12')
), opened AS (
    SELECT DISTINCT anonymous_id, contact_id, create_date AS day FROM led l JOIN deals USING (contact_id)
    WHERE acquisition_channel = 'Marketing' AND create_date BETWEEN l.day AND least(l.day + 90, DATE '2025-02-12')
), toured AS (
    SELECT DISTINCT anonymous_id, contact_id, CAST(tour_time AS DATE) AS day
    FROM opened o JOIN {{tours_and_calls}} USING (contact_id)
    WHERE meeting_type = 'Tour' AND CAST(tour_time AS DATE) BETWEEN o.day AND least(o.day + 90, DATE '2025-02-12')
), won AS (
    SELECT anonymous_id FROM toured t JOIN deals USING (contact_id)
    WHERE acquisition_channel = 'Marketing' AND pipeline_stage = 'Closed Won'
        AND close_date BETWEEN t.day AND least(t.day + 90, DATE '2025-02-12')
), reached AS (
    SELECT anonymous_id, 1 AS stage_order FROM visited UNION SELECT anonymous_id, 2 FROM led
    UNION SELECT anonymous_id, 3 FROM opened UNION SELECT anonymous_id, 4 FROM toured
    UNION SELECT anonymous_id, 5 FROM won
), cohorts AS (
    SELECT anonymous_id, CAST(date_trunc('month', min(day)) AS DATE) AS cohort_month FROM visited GROUP BY ALL
), counted AS (
    SELECT cohort_month, s.stage_order, stage, count(*) FILTER (r.stage_order = s.stage_order) AS visitors
    FROM cohorts JOIN reached r USING (anonymous_id),
        (VALUES (1, 'web_traffic'), (2, 'leads'), (3, 'opptys'), (4, 'tour_scheduled'), (5, 'won'))
        s(stage_order, stage)
    GROUP BY ALL
)
SELECT *, visitors / nullif(lag(visitors) OVER (PARTITION BY cohort_month ORDER BY stage_order), 0) AS conversion
FROM counted
