-- uses: export_documents
WITH changes AS (
  SELECT * FROM ordered_exports JOIN export_documents USING (export_id)
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY household_id ORDER BY export_no)
)
SELECT household_id, row_number() OVER builds AS version_no, export_id, modified_at AS published_at,
       lead(modified_at) OVER builds AS replaced_at,
       if(replaced_at IS NULL, household_id || '/data.json', NULL) AS path,
       spend_rows, total_spend, total_income
FROM changes
WINDOW builds AS (PARTITION BY household_id ORDER BY export_no)
