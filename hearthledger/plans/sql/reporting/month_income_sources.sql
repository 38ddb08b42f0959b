-- uses: income_rows
SELECT household_id, month, income_source AS name,
       row_number() OVER (PARTITION BY household_id, month ORDER BY sum(amount) DESC, income_source)
         AS rank,
       floor(sum(amount) + 0.5)::BIGINT AS whole_total
FROM income_rows
GROUP BY household_id, month, income_source
