-- uses: exported_rows as raw, classification
SELECT book::BIGINT AS export_id, household_id, row_seq, flow, month, txn_ts::DATE AS txn_date,
       if(flow = 'income', 'incomeTransactions', 'transactions') AS dataset,
       if(flow = 'income', income_source, merchant) AS name,
       if(flow = 'income', NULL, category) AS category, account_name,
       coalesce(spend, amount) AS amount
FROM classification
WHERE flow IN ('expense', 'refund', 'income')
