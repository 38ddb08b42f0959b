-- uses: pieced_rows as raw, months_per_book
SELECT household_id, month, expenses, income, transfers, count(DISTINCT export_id) AS exports_used
FROM months_per_book JOIN raw USING (household_id, month)
GROUP BY ALL
