-- uses: latest_export, export_documents
WITH first_run AS (
  SELECT household_id, arg_max(export_id, export_no) AS export_id
  FROM ordered_exports
  WHERE modified_at < TIMESTAMP '2026-07-01'
  GROUP BY 1
)
SELECT household_id, l.export_id,
       CASE WHEN l.export_id IS NULL THEN 'no_export'
            WHEN later.export_id IS NULL THEN 'failed'
            WHEN earlier.export_id IS NULL THEN 'created'
            WHEN later.content = earlier.content THEN 'unchanged'
            ELSE 'replaced' END AS outcome,
       coalesce(later.spend_rows, earlier.spend_rows) AS spend_rows,
       coalesce(later.total_spend, earlier.total_spend) AS total_spend,
       coalesce(later.total_income, earlier.total_income) AS total_income
FROM latest_export l
LEFT JOIN first_run f USING (household_id)
LEFT JOIN export_documents later ON later.export_id = l.export_id
LEFT JOIN export_documents earlier ON earlier.export_id = f.export_id
