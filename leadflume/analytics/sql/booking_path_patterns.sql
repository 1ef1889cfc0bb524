WITH RECURSIVE views AS (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY hit_number, page) AS place
    FROM (SELECT DISTINCT visit_id, hit_number, split_part(page_path, '?', 1) AS page FROM hits WHERE page_path NOTNULL)
), paths AS (
    SELECT visit_id, min(place) FILTER (page = '/thank-you') AS booked_at FROM views GROUP BY ALL
), steps AS (
    SELECT * FROM views JOIN paths USING (visit_id) WHERE booked_at IS NULL OR place < booked_at
), matches(visit_id, books, pattern, place) AS (
    SELECT visit_id, booked_at IS NOT NULL, CAST([] AS VARCHAR[]), CAST(0 AS BIGINT) FROM paths
    UNION ALL
    SELECT * FROM (
        SELECT visit_id, books, list_append(pattern, page) AS longer, min(s.place)
        FROM matches m JOIN steps s USING (visit_id) WHERE s.place > m.place GROUP BY ALL
    )
    QUALIFY 100 * count(*) FILTER (books) OVER (PARTITION BY longer)
        >= (SELECT greatest(count(booked_at), 500) FROM paths)
)
SELECT
    pattern, count(*) FILTER (books) AS bookings, count(*) AS paths, bookings / count(*) AS booking_rate,
    booking_rate / (SELECT count(booked_at) / count(*) FROM paths) AS lift
FROM matches WHERE len(pattern) > 0 GROUP BY pattern
