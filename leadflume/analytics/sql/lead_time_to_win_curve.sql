WITH leads AS (
    SELECT
        if(digital_channel = 'Paid', 'paid', 'unpaid') AS channel, create_date,
        (SELECT min(close_date) FROM deals d
            WHERE d.contact_id = c.contact_id AND pipeline_stage = 'Closed Won'
            AND close_date BETWEEN c.create_date AND DATE '2025-02-12') AS won_on
    FROM contacts c
    WHERE acquisition_channel = 'Marketing' AND create_date <= DATE '2025-02-12'
), durations AS (
    SELECT channel, won_on, CAST(coalesce(won_on, DATE '2025-02-12') - create_date AS INTEGER) AS age_days FROM leads
), steps AS (
    SELECT
        channel, age_days,
        (SELECT count(*) FROM durations d WHERE d.channel = w.channel AND d.age_days >= w.age_days) AS at_risk, wins
    FROM (SELECT channel, age_days, count(*) AS wins FROM durations WHERE won_on IS NOT NULL GROUP BY ALL) w
)
SELECT *, 1 - product(1 - wins / at_risk) OVER (PARTITION BY channel ORDER BY age_days) AS won_share FROM steps
