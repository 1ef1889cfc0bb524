WITH touches AS (
    SELECT anonymous_id, dau_date, if(bool_or(true_paid = 1), 'paid', 'unpaid') AS channel
    FROM visits
    WHERE anonymous_id != '00000000-00000000'
    GROUP BY ALL
), credits AS (
    SELECT
        CAST(date_trunc('month', create_date) AS DATE) AS lead_month, coalesce(channel, 'untracked') AS channel,
        row_number() OVER (PARTITION BY contact_id ORDER BY dau_date) AS place,
        count(*) OVER (PARTITION BY contact_id) AS touch_count
    FROM contacts c LEFT JOIN touches t ON t.anonymous_id = c.anonymous_id AND t.dau_date <= c.create_date
    WHERE acquisition_channel = 'Marketing' AND create_date IS NOT NULL
)
SELECT
    lead_month, channel, count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = touch_count) AS last_touch,
    sum(1 / touch_count) AS equal_share
FROM credits
GROUP BY ALL
