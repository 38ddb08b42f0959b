-- The counts and the score of independent tokens, which the hidden Markov model has to beat.
WITH id_bits AS (
    SELECT *, flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)]
        FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]) AS bits
    FROM documents
), texts AS (
    -- The fold comes from the CRC-32 of the id, worked out bit by bit.
    SELECT doc_id, xor(4294967295, list_reduce(bits,
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295)) % 10 = 0
        AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM id_bits
), tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
