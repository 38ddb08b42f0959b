-- uses: export_validation
SELECT export_id, row_no, household_id, txn_ts, strftime(txn_ts, '%Y-%m') AS month, merchant,
       category,
       account_name, original_statement, amount
FROM export_records
WHERE row_no > 0 AND export_id IN (SELECT export_id FROM export_validation WHERE status = 'ok')
