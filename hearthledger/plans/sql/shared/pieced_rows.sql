-- uses: export_load, valid_exports
WITH spans AS (
  SELECT household_id, export_id, age, min(txn_ts::DATE) AS first_day, max(txn_ts::DATE) AS last_day
  FROM export_load JOIN valid_exports USING (household_id, export_id)
  GROUP BY ALL
)
SELECT 'history' AS book, row_number() OVER (ORDER BY age, row_no) AS row_seq, l.*
FROM export_load l JOIN spans own USING (export_id)
WHERE txn_ts IS NOT NULL AND NOT EXISTS (
  FROM spans newer
  WHERE newer.household_id = l.household_id AND newer.age < own.age
    AND l.txn_ts::DATE BETWEEN newer.first_day AND newer.last_day)
