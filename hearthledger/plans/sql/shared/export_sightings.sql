-- uses: export_load
WITH firsts AS (
  SELECT *, count(*) OVER in_file AS copies
  FROM export_load JOIN (SELECT export_id, export_no, modified_at
  FROM ordered_exports) USING (export_id)
  WINDOW in_file AS (PARTITION BY export_id, txn_ts, merchant, amount, account_name,
    original_statement)
  QUALIFY row_no = min(row_no) OVER in_file
)
SELECT *, row_number() OVER timeline AS sighting_no,
       lead(export_id) OVER timeline IS NULL AS is_last,
       lag(export_id) OVER timeline AS previous_export_id,
       lag(category) OVER timeline AS old_category
FROM firsts
WINDOW timeline AS (
  PARTITION BY household_id, txn_ts, merchant, amount, account_name, original_statement
  ORDER BY export_no)
