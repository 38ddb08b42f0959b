-- uses: spend_rows
SELECT household_id, month, category AS name,
       row_number() OVER (PARTITION BY household_id, month ORDER BY sum(spend) DESC, category)
         AS rank,
       floor(sum(spend) + 0.5)::BIGINT AS whole_total
FROM spend_rows
WHERE category IS NOT NULL
GROUP BY household_id, month, category
QUALIFY rank <= 15
