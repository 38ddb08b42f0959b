-- uses: ledger_dedup, classify_ledger
SELECT l.household_id,
       CASE WHEN d.row_seq IS NULL THEN 'duplicate'
            WHEN list_contains(tracked_accounts, l.account_name) IS NOT TRUE
              THEN 'untracked_account'
            ELSE coalesce(flow, 'other_year') END AS fate,
       count(*) AS row_count, count(*) - count(l.amount) AS null_amounts,
       coalesce(sum(l.amount), 0) AS total
FROM ledger_rows l
LEFT JOIN households h ON h.household_id = l.household_id
LEFT JOIN ledger_dedup d ON d.row_seq = l.row_seq
LEFT JOIN classify_ledger c ON c.row_seq = l.row_seq
GROUP BY 1, 2
