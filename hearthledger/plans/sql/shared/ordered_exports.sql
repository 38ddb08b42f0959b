SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY modified_at, file_name, export_id)
            AS export_no
FROM export_files
WHERE ends_with(file_name, '.csv') AND contains(lower(file_name), 'transaction')
  AND NOT contains(file_name, '/') AND NOT starts_with(file_name, '.')
