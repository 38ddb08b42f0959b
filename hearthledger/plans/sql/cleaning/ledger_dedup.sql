SELECT row_seq, household_id, txn_ts, merchant, category, account_name, original_statement, amount,
       count(*) OVER same AS copies,
       count(DISTINCT [category]) OVER same > 1 AS category_conflict
FROM ledger_rows
WINDOW same AS (
  PARTITION BY household_id, txn_ts, merchant, amount, account_name, original_statement)
QUALIFY row_seq = min(row_seq) OVER same
