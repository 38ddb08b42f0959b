-- uses: spend_rows
WITH centred AS (
  SELECT row_seq, household_id, category, spend, quantile_disc(spend, 0.5) OVER alike AS typical
  FROM spend_rows
  WHERE flow = 'expense' AND category IS NOT NULL
  WINDOW alike AS (PARTITION BY household_id, category)
  QUALIFY count(*) OVER alike >= 20
)
SELECT *, (spend - typical)::DOUBLE / spread::DOUBLE AS score
FROM (
  SELECT *, quantile_disc(abs(spend - typical), 0.5) OVER (PARTITION BY household_id, category)
    AS spread
  FROM centred
)
WHERE spread > 0 AND spend - typical > 10 * spread::DECIMAL(28, 2)
