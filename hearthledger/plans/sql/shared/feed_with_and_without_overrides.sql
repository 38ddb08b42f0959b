SELECT unnest(['with overrides', 'without overrides']) AS book, * FROM ledger_rows
