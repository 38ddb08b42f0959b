-- uses: spend_rows
SELECT household_id, category AS name,
       row_number() OVER (PARTITION BY household_id ORDER BY sum(spend) DESC, category) AS rank,
       sum(spend) AS total, count(*) AS txn_count
FROM spend_rows
WHERE category IS NOT NULL
GROUP BY household_id, category
QUALIFY rank <= 15
