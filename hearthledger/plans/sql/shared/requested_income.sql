-- uses: income_rows
SELECT request_kind, request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY txn_date DESC, row_seq) AS position,
       row_seq, txn_date, income_source, amount
FROM (SELECT DISTINCT * FROM view_requests) JOIN income_rows USING (household_id)
WHERE coalesce(chosen_month, '') IN ('', month)
  AND (request_kind = 'income_month'
    OR (request_kind = 'income_source' AND income_source = clicked_name))
