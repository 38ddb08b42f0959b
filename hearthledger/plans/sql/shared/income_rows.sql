-- uses: classify_ledger
SELECT *, txn_ts::DATE AS txn_date FROM classify_ledger WHERE flow = 'income'
