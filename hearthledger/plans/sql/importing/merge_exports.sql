-- uses: export_sightings
SELECT export_id, row_no, household_id, txn_ts, merchant, category, account_name,
       original_statement,
       amount, sighting_no AS exports_seen
FROM export_sightings
WHERE is_last
