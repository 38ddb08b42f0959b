-- uses: feed_before_and_after_close as raw, months_per_book
SELECT household_id, month,
       coalesce(b.expenses, 0) AS expenses_before, coalesce(a.expenses, 0) AS expenses_after,
       coalesce(b.income, 0) AS income_before, coalesce(a.income, 0) AS income_after,
       coalesce(b.transfers, 0) AS transfers_before, coalesce(a.transfers, 0) AS transfers_after
FROM (FROM months_per_book WHERE book = 'before') b
FULL JOIN (FROM months_per_book WHERE book = 'after') a USING (household_id, month)
WHERE month <= '2026-03'
  AND (expenses_before <> expenses_after OR income_before <> income_after
       OR transfers_before <> transfers_after)
