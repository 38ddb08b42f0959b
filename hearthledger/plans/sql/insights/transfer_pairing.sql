-- uses: ledger_dedup
WITH legs AS (
  SELECT * FROM ledger_dedup
  WHERE category IN ('Transfer', 'Credit Card Payment') AND txn_ts IS NOT NULL
    AND account_name IS NOT NULL
), pairs AS (
  SELECT o.row_seq, i.row_seq AS in_row_seq, i.account_name AS to_account,
         i.txn_ts::DATE - o.txn_ts::DATE AS days_apart
  FROM legs o JOIN legs i ON i.household_id = o.household_id AND i.amount = -o.amount
  WHERE o.amount < 0 AND i.account_name <> o.account_name AND days_apart BETWEEN 0 AND 5
  QUALIFY row_number() OVER (PARTITION BY o.row_seq ORDER BY days_apart, i.row_seq) = 1
      AND row_number() OVER (PARTITION BY i.row_seq ORDER BY days_apart, o.row_seq) = 1
)
SELECT row_seq, household_id, amount, in_row_seq, to_account, days_apart
FROM legs LEFT JOIN pairs USING (row_seq)
WHERE amount < 0
