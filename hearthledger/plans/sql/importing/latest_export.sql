-- uses: ordered_exports
SELECT f.household_id, arg_max(e.export_id, export_no) AS export_id,
       arg_max(e.file_name, export_no) AS file_name,
       arg_max(e.modified_at, export_no) AS modified_at,
       count(export_no) AS exports, count(*) - count(export_no) AS ignored_files
FROM export_files f LEFT JOIN ordered_exports e ON e.export_id = f.export_id
GROUP BY 1
