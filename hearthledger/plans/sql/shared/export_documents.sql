-- uses: valid_exports, export_listings, export_months
SELECT export_id, to_json({'months': months, 'entries': entries})::VARCHAR AS content,
       coalesce(spend_rows, 0) AS spend_rows, coalesce(total_spend, 0) AS total_spend,
       coalesce(total_income, 0) AS total_income
FROM valid_exports
LEFT JOIN (
  SELECT export_id, list((month, expenses, income, transfers) ORDER BY month) AS months
  FROM export_months GROUP BY 1
) USING (export_id)
LEFT JOIN (
  SELECT export_id,
         list((dataset, txn_date, name, category, account_name, amount)
              ORDER BY dataset, flow, row_seq) AS entries,
         count(*) FILTER (flow <> 'income') AS spend_rows,
         sum(amount) FILTER (flow <> 'income') AS total_spend,
         sum(amount) FILTER (flow = 'income') AS total_income
  FROM export_listings GROUP BY 1
) USING (export_id)
