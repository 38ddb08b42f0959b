-- uses: latest_export, export_listings, export_months
WITH listed AS (
  SELECT *, if(flow = 'income', name, category) AS series
  FROM export_listings SEMI JOIN latest_export USING (export_id)
), totals AS (
  SELECT household_id, dataset, series, sum(amount) AS total,
         row_number() OVER (PARTITION BY household_id, dataset ORDER BY sum(amount) DESC, series)
           AS rank
  FROM listed
  WHERE series IS NOT NULL
  GROUP BY 1, 2, 3
  QUALIFY rank <= 15 OR dataset = 'incomeTransactions'
)
SELECT household_id, 'monthly' AS dataset,
       row_number() OVER (PARTITION BY household_id ORDER BY month) AS position,
       NULL::VARCHAR AS name, month, expenses AS amount
FROM export_months SEMI JOIN latest_export USING (export_id)
UNION ALL
SELECT household_id, if(dataset = 'transactions', 'categories', 'incomeCategories'), rank, series,
       NULL,
       total
FROM totals
UNION ALL
SELECT household_id, if(dataset = 'transactions', 'catByMonth', 'incByMonth'),
       row_number() OVER (PARTITION BY household_id, dataset ORDER BY rank, month), series, month,
       coalesce(sum(amount), 0)
FROM totals
JOIN (SELECT DISTINCT household_id, dataset, month FROM listed WHERE series IS NOT NULL)
  USING (household_id, dataset)
LEFT JOIN listed USING (household_id, dataset, series, month)
GROUP BY household_id, dataset, rank, series, month
UNION ALL
SELECT household_id, dataset,
       row_number() OVER (PARTITION BY household_id, dataset ORDER BY flow, row_seq), name, month,
       amount
FROM listed
