WITH targets AS (
    SELECT 'visits' AS table_name, city AS target FROM geo WHERE city IS NOT NULL
    UNION SELECT 'contacts', location_id FROM geo
), unknown_places AS (
    SELECT table_name, stated, count(*) AS row_count
    FROM (SELECT 'visits', city FROM visits UNION ALL SELECT 'contacts', location FROM contacts) s(table_name, stated)
    WHERE stated IS NOT NULL AND NOT EXISTS (FROM targets t WHERE t.table_name = s.table_name AND target = stated)
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits of bytes, so each pair's characters are first renamed to characters of one byte.
    SELECT
        table_name, stated, target,
        array_to_string(list_distinct(string_split(lower(stated || target), '')), '') AS letters,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, length(letters) + 1)], '') AS bytes,
        levenshtein(translate(lower(stated), letters, bytes), translate(lower(target), letters, bytes)) AS distance
    FROM unknown_places JOIN targets USING (table_name)
), nearest AS (
    FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY table_name, stated)
)
SELECT
    table_name, stated, row_count, CAST(distance AS INTEGER) AS distance, CAST(count(target) AS INTEGER) AS candidates,
    CASE WHEN count(target) = 1 THEN min(target) END AS repaired
FROM unknown_places LEFT JOIN nearest USING (table_name, stated)
GROUP BY ALL
