-- uses: spend_rows
SELECT row_seq, household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY flow, row_seq) AS position,
       txn_date, merchant, category, account_name, spend, month
FROM spend_rows
