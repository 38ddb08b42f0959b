WITH silences AS (
  SELECT household_id, received_at AS silent_since, lead(received_at) OVER timeline AS resumed_at,
         lead(count(*), 1, 0) OVER timeline AS backlog_rows,
         epoch_us(coalesce(lead(received_at) OVER timeline, max(received_at) OVER ()))
           - epoch_us(received_at) AS microseconds
  FROM ledger_rows
  GROUP BY household_id, received_at
  WINDOW timeline AS (PARTITION BY household_id ORDER BY received_at)
)
SELECT household_id, silent_since, resumed_at, microseconds // 3600000000 AS silent_hours,
       backlog_rows
FROM silences
WHERE microseconds > 168 * 3600000000
