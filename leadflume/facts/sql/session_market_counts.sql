SELECT
    CAST(visit_start_time AS DATE) AS visit_date, medium, source, campaign, continent,
    count(DISTINCT visit_id) AS visits,
    count(DISTINCT visit_id) FILTER (regexp_matches(page_path, 'dallas|park-district')) AS dallas_visits,
    count(DISTINCT visit_id) FILTER (regexp_matches(page_path, 'irvine|park-place|orange.county', 's'))
        AS irvine_visits,
    count(DISTINCT visit_id) FILTER (regexp_matches(page_path, 'london|hammersmith|st-mary|st-martin')) AS london_visits
FROM sessions LEFT JOIN hits USING (visit_id)
GROUP BY ALL
