-- uses: export_sightings
SELECT export_id, row_no, household_id, modified_at AS changed_at, previous_export_id, old_category,
       category AS new_category,
       row_number() OVER (
         PARTITION BY household_id, txn_ts, merchant, amount, account_name, original_statement
         ORDER BY export_no) AS change_no
FROM export_sightings
WHERE sighting_no > 1 AND category IS DISTINCT FROM old_category
