-- uses: export_records
WITH counts AS (
  SELECT export_id, any_value(header) AS header, max(width) AS width, count(*) - 1 AS records,
         count(date_text) FILTER (row_no > 0 AND txn_ts IS NULL) AS bad_dates,
         count(amount_text) FILTER (row_no > 0 AND amount IS NULL) AS bad_amounts
  FROM export_records
  GROUP BY 1
), judged AS (
  SELECT *, CASE
    WHEN (length(csv_text) - length(replace(csv_text, '"', ''))) % 2 = 1 THEN 'malformed'
    WHEN header IS NULL THEN 'empty'
    WHEN width > len(header) THEN 'malformed'
    WHEN NOT list_has_all(header, ['Date', 'Merchant', 'Category', 'Account', 'Amount'])
      THEN 'missing_column'
    END AS defect
  FROM ordered_exports LEFT JOIN counts USING (export_id)
)
SELECT export_id, household_id, coalesce(defect, if(bad_dates > 0, 'bad_date', 'ok')) AS status,
       if(defect IS NULL, records, NULL) AS records,
       if(defect IS NULL, bad_dates, NULL) AS bad_dates,
       if(defect IS NULL, bad_amounts, NULL) AS bad_amounts,
       if(defect IS NULL, list_contains(header, 'Original Statement'), NULL) AS has_statement
FROM judged
