-- uses: monthly_summary, category_by_month, income_by_month
SELECT household_id, dataset, count(*) AS entries, sum(amount) AS total
FROM (
  SELECT household_id, 'monthly' AS dataset, expenses AS amount FROM monthly_summary
  UNION ALL SELECT household_id, 'categories', total FROM category_totals
  UNION ALL SELECT household_id, 'catByMonth', total FROM category_by_month
  UNION ALL SELECT household_id, 'incomeCategories', total FROM income_by_source
  UNION ALL SELECT household_id, 'incByMonth', total FROM income_by_month
  UNION ALL SELECT household_id, 'transactions', spend FROM spend_rows
  UNION ALL SELECT household_id, 'incomeTransactions', amount FROM income_rows
)
GROUP BY 1, 2
