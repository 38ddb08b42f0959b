-- uses: income_by_month, monthly_summary
WITH sources AS (
  SELECT household_id, name, rank,
         row_number() OVER (PARTITION BY household_id, name = 'Other Income' ORDER BY rank) AS place
  FROM income_by_source
)
SELECT household_id, name, month, coalesce(cells.total, 0) AS total,
       avg(nullif(cells.total, 0)) OVER (PARTITION BY household_id, name) AS active_avg,
       rank AS series_rank, name = 'Rental Income'
         OR (name <> 'Other Income' AND place <= 3) AS shown
FROM sources
JOIN monthly_summary USING (household_id)
LEFT JOIN income_by_month cells USING (household_id, name, month)
