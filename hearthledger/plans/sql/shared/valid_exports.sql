-- uses: export_validation
SELECT export_id, household_id, export_no,
       row_number() OVER (PARTITION BY household_id ORDER BY export_no DESC) AS age
FROM ordered_exports JOIN export_validation USING (export_id, household_id)
WHERE status = 'ok'
