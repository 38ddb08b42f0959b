-- uses: dashboard_build
WITH entries AS (
  SELECT household_id, count(*) FILTER (dataset = 'transactions') AS spend_rows,
         count(*) FILTER (dataset = 'monthly') AS months,
         count(*) FILTER (dataset = 'categories') AS categories,
         count(*) FILTER (dataset = 'incomeCategories') AS income_sources
  FROM latest_export LEFT JOIN dashboard_build USING (household_id)
  GROUP BY 1
), counts AS (
  SELECT export_id, records AS rows_read,
         (SELECT count(DISTINCT (txn_ts, merchant, amount, account_name, original_statement))
          FROM export_load l WHERE l.export_id = v.export_id) AS rows_after_dedup,
         (SELECT count(*) FROM classification WHERE book = v.export_id::VARCHAR) AS rows_in_scope,
         spend_rows, months, categories, income_sources,
         (SELECT count(DISTINCT tracked)
          FROM (SELECT household_id, unnest(tracked_accounts) AS tracked FROM households) h
          WHERE h.household_id = v.household_id AND NOT EXISTS (
            FROM export_load l WHERE l.export_id = v.export_id AND l.account_name = h.tracked)
         ) AS missing_accounts
  FROM export_validation v JOIN entries USING (household_id)
  WHERE status = 'ok'
)
SELECT l.household_id, export_id, coalesce(status, 'no_export') AS status,
       counts.* EXCLUDE (export_id),
       rows_in_scope = 0 AS empty_warning
FROM latest_export l LEFT JOIN export_validation USING (export_id)
LEFT JOIN counts USING (export_id)
