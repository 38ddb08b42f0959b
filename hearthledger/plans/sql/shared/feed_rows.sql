SELECT 'feed' AS book, * FROM ledger_rows
