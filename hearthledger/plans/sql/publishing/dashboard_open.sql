-- uses: latest_export, valid_exports, export_listings, export_months
WITH pages AS (
  SELECT household_id, export_id, max(month) AS latest_month,
         coalesce(sum(income) FILTER (month <> '2026-07'), 0) AS total_income,
         coalesce(sum(expenses) FILTER (month <> '2026-07'), 0) AS total_spend
  FROM latest_export
  JOIN valid_exports USING (household_id, export_id)
  LEFT JOIN export_months USING (household_id, export_id)
  GROUP BY 1, 2
), shown AS (
  SELECT export_id, flow <> 'income' AS is_spend, name, category, amount,
         sum(amount) OVER (PARTITION BY export_id, dataset, name) AS of_name,
         sum(amount) OVER (PARTITION BY export_id, dataset, category) AS of_category
  FROM export_listings JOIN pages USING (export_id)
  WHERE month = latest_month
)
SELECT household_id, latest_month, total_income, total_spend,
       if(total_income > 0, (100 * (total_income - total_spend))::DOUBLE / total_income::DOUBLE, 0)
         AS savings_rate,
       any_value(category ORDER BY of_category DESC, category) AS top_category,
       any_value(name ORDER BY of_name DESC, name) FILTER (is_spend) AS top_merchant,
       any_value(name ORDER BY of_name DESC, name) FILTER (NOT is_spend) AS top_source,
       count(*) FILTER (is_spend) AS month_rows,
       coalesce(sum(amount) FILTER (is_spend), 0) AS month_spend
FROM pages LEFT JOIN shown USING (export_id)
GROUP BY 1, 2, 3, 4
