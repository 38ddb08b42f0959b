-- uses: feed_with_and_without_overrides as raw, classification
SELECT household_id, category,
       coalesce(sum(spend) FILTER (book = 'without overrides'), 0) AS spend_without,
       coalesce(sum(spend) FILTER (book = 'with overrides'), 0) AS spend_with,
       count(*) FILTER (book = 'without overrides') AS rows_without,
       count(*) FILTER (book = 'with overrides') AS rows_with,
       spend_with - spend_without AS change
FROM classification
WHERE spend IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
HAVING spend_with <> spend_without OR rows_with <> rows_without
