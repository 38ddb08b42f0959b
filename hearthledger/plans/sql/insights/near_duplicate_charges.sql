-- uses: ledger_dedup
SELECT row_seq, household_id, lag(row_seq) OVER alike AS prior_row_seq, merchant, amount,
       txn_ts::DATE - lag(txn_ts::DATE) OVER alike AS days_apart
FROM ledger_dedup
WHERE amount < 0 AND txn_ts IS NOT NULL AND merchant IS NOT NULL AND account_name IS NOT NULL
WINDOW alike AS (PARTITION BY household_id, account_name, merchant, amount ORDER BY txn_ts, row_seq)
QUALIFY days_apart <= 3
