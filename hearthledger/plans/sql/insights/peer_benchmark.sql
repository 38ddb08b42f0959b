-- uses: spend_rows, cashflow_kpis
WITH averages AS (
  SELECT household_id, category,
         (sign(sum(spend)) * ((abs(sum(spend) * 200)::HUGEINT + months)
           // (2 * months)))::DECIMAL(28)
           * 0.01 AS monthly_avg
  FROM spend_rows JOIN cashflow_kpis USING (household_id)
  WHERE category IS NOT NULL AND month <> '2026-07'
  GROUP BY household_id, category, months
)
SELECT *, count(*) OVER alike AS peers, quantile_disc(monthly_avg, 0.5) OVER alike AS peer_median,
       100 * (rank() OVER (alike ORDER BY monthly_avg) - 1) / count(*) OVER alike AS pct_below
FROM averages
WINDOW alike AS (PARTITION BY category)
