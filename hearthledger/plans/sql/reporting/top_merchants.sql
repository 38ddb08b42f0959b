-- uses: spend_rows
WITH totals AS (
  SELECT household_id, coalesce(month, 'all') AS period, merchant, sum(spend) AS total
  FROM spend_rows
  WHERE merchant IS NOT NULL
  GROUP BY household_id, merchant, ROLLUP (month)
)
SELECT household_id, period, merchant, row_number() OVER by_size AS rank, total,
       floor(total + 0.5)::BIGINT AS whole_total,
       round((10000 * total)::DOUBLE
             / (100 * coalesce(nullif(first(total) OVER by_size, 0), 1))::DOUBLE)::BIGINT
         AS pct_of_leader
FROM totals
WINDOW by_size AS (PARTITION BY household_id, period ORDER BY total DESC, merchant)
QUALIFY rank <= 12
