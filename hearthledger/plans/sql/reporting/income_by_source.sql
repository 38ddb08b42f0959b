-- uses: income_rows
SELECT household_id, income_source AS name,
       row_number() OVER (PARTITION BY household_id ORDER BY sum(amount) DESC, income_source)
         AS rank,
       sum(amount) AS total, count(*) AS txn_count
FROM income_rows
GROUP BY household_id, income_source
