-- uses: dated_months
SELECT household_id, month, row_number() OVER timeline AS position,
       month = max(month) OVER (PARTITION BY household_id) AS is_default,
       coalesce(date_diff('month', lag(first_day) OVER timeline, first_day) - 1, 0) AS gap_before
FROM dated_months
WINDOW timeline AS (PARTITION BY household_id ORDER BY month)
