-- uses: override_hits
SELECT row_seq, household_id, category AS old_category,
       arg_max(new_category, override_id) AS new_category, count(*) AS hits
FROM ledger_rows JOIN override_hits USING (row_seq)
GROUP BY ALL
