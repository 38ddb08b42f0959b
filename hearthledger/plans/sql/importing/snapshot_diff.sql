-- uses: valid_exports, export_listings
SELECT household_id, dataset, txn_date, name, category, account_name, amount,
       if(sum(if(age = 1, 1, -1)) > 0, 'added', 'removed') AS change,
       abs(sum(if(age = 1, 1, -1)))::BIGINT AS copies
FROM export_listings JOIN valid_exports USING (export_id, household_id)
WHERE age <= 2 AND household_id IN (SELECT household_id FROM valid_exports WHERE age = 2)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING copies > 0
