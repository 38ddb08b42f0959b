-- uses: income_rows
SELECT row_seq, household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY row_seq) AS position,
       txn_date, income_source, amount, account_name, month
FROM income_rows
