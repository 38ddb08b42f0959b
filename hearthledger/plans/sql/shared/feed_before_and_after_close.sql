SELECT 'before' AS book, * FROM ledger_rows WHERE received_at < TIMESTAMP '2026-04-01'
UNION ALL
SELECT 'after', * FROM ledger_rows
