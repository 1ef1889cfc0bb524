WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs
), onward AS (
    SELECT doc, place,
        concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along, '') AS four
    FROM placed WINDOW along AS (PARTITION BY doc ORDER BY place)
), phrases (phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
), places AS (
    SELECT doc, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM onward JOIN phrases ON starts_with(four, phrase) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN places USING (doc)
