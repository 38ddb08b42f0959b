-- uses: ledger_dedup
SELECT ledger_dedup.*
FROM ledger_dedup JOIN households USING (household_id)
WHERE year(txn_ts) IN (2025, 2026) AND list_contains(tracked_accounts, account_name)
