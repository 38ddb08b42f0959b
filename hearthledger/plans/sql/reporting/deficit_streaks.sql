-- uses: dated_months
WITH deficits AS (
  SELECT *, first_day - to_months((row_number()
    OVER (PARTITION BY household_id ORDER BY month))::INT)
              AS streak
  FROM dated_months
  WHERE income < expenses AND month <> '2026-07'
)
SELECT household_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       sum(expenses - income) AS shortfall,
       first(month ORDER BY expenses - income DESC, month) AS worst_month
FROM deficits
GROUP BY household_id, streak
