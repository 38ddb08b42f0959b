-- uses: exported_rows as raw, months_per_book
SELECT household_id, month, book::BIGINT AS export_id, expenses, income, transfers
FROM months_per_book
