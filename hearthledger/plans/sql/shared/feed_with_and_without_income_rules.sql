SELECT unnest(['with income rules', 'without income rules']) AS book, * FROM ledger_rows
