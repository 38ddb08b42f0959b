-- uses: ledger_dedup
SELECT row_seq, household_id, txn_ts, merchant, category, account_name, original_statement, amount,
       received_at
FROM ledger_rows SEMI JOIN ledger_dedup USING (row_seq)
