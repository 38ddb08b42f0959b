-- uses: spend_rows
SELECT household_id, period, breakdown, name, sum(spend) AS net_spend, count(*) AS txn_count,
       count(DISTINCT merchant) AS merchants
FROM (
  SELECT *, unnest(['total', 'category', 'account']) AS breakdown,
         unnest(['', coalesce(category, ''), account_name]) AS name
  FROM (SELECT *, unnest([month, left(month, 4), 'all']) AS period FROM spend_rows)
)
GROUP BY 1, 2, 3, 4
