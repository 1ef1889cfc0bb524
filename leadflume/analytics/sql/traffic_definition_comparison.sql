SELECT
    funnel_month, city,
    CAST(coalesce(v.total, 0) AS DECIMAL(20, 4)) AS visitor_traffic,
    CAST(coalesce(s.total, 0) AS DECIMAL(20, 4)) AS session_traffic,
    CAST(session_traffic AS DOUBLE) / nullif(visitor_traffic, 0) AS sessions_per_visitor
FROM (SELECT funnel_month, city, sum(value) AS total FROM {{fact_web_traffic}} GROUP BY ALL) v
FULL JOIN (SELECT funnel_month, city, sum(value) AS total FROM {{fact_session_traffic}} GROUP BY ALL) s
    USING (funnel_month, city)
WHERE funnel_month IS NOT NULL
