WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, sha256(string_agg(word, ' ') OVER ahead) AS content
    FROM positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, 1 AS repeated FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), judged AS (
    SELECT doc_id, place, word, count(repeated) OVER behind > 0 AS removed
    FROM positions LEFT JOIN repeats USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
