WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM placed WINDOW along AS (PARTITION BY doc ORDER BY place)
), covered AS (
    SELECT doc, unnest([place, place + 1, place + 2]) AS place
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, three) > 1
), repeats AS (
    SELECT doc, count(DISTINCT place) AS n FROM covered GROUP BY doc
), counted AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs LEFT JOIN repeats USING (doc)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
