-- uses: spend_rows
SELECT *, spend_2026 - spend_2025 AS change,
       CASE WHEN spend_2025 > 0 THEN (100 * change)::DOUBLE / spend_2025::DOUBLE END AS change_pct,
       row_number() OVER (PARTITION BY household_id ORDER BY change DESC, category) AS rank
FROM (
  SELECT household_id, category, coalesce(sum(spend) FILTER (year(txn_ts) = 2025), 0) AS spend_2025,
         coalesce(sum(spend) FILTER (year(txn_ts) = 2026), 0) AS spend_2026
  FROM spend_rows
  WHERE category IS NOT NULL AND month(txn_ts) <= 6
  GROUP BY 1, 2
)
