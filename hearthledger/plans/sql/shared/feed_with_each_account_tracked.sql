SELECT 'feed' AS book, * FROM ledger_rows
UNION ALL
SELECT book, ledger_rows.*
FROM ledger_rows JOIN (
  SELECT DISTINCT household_id, 'tracking ' || account_name AS book
  FROM ledger_rows LEFT JOIN households USING (household_id)
  WHERE account_name IS NOT NULL AND list_contains(tracked_accounts, account_name) IS NOT TRUE
) USING (household_id)
