-- uses: spend_rows
SELECT household_id, category AS name, sum(spend) AS total,
       row_number() OVER (PARTITION BY household_id ORDER BY sum(spend) DESC, category) AS rank,
       row_number() OVER (PARTITION BY household_id ORDER BY category) AS option_no
FROM spend_rows
WHERE category IS NOT NULL
GROUP BY household_id, category
