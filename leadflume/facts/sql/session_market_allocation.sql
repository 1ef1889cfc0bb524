SELECT
    visit_date, medium, source, campaign, continent,
    unnest(['Dallas', 'Irvine', 'London', 'Not Specified']) AS city,
    unnest([dallas, irvine, london, total - dallas - irvine - london]) AS visits
FROM (
    SELECT * RENAME (visits AS total),
        if(campaign ILIKE '%dallas%', visits, dallas_visits) AS dallas,
        if(campaign ILIKE '%irvine%', visits, irvine_visits) AS irvine,
        if(campaign ILIKE '%london%', visits, london_visits) AS london
    FROM {{session_market_counts}}
)
