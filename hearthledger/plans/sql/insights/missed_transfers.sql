-- uses: spend_rows, transfer_pairing
SELECT household_id, category, merchant, to_account, count(*) AS transfers, sum(spend) AS total,
       max(txn_date) AS last_date
FROM spend_rows JOIN transfer_pairing USING (household_id, row_seq)
WHERE in_row_seq IS NOT NULL
GROUP BY 1, 2, 3, 4
