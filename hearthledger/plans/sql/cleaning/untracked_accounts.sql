-- uses: feed_with_each_account_tracked as raw, classification
WITH sums AS (
  SELECT book, household_id, coalesce(sum(spend), 0) AS spend,
         coalesce(sum(amount) FILTER (flow = 'income'), 0) AS income
  FROM classification GROUP BY ALL
), own AS (
  SELECT book, household_id, account_name, count(*) AS txn_count, max(txn_ts::DATE) AS last_date,
         coalesce(sum(spend), 0) AS own_spend
  FROM classification WHERE book = 'tracking ' || account_name GROUP BY ALL
)
SELECT household_id, account_name, txn_count, last_date, own_spend,
       wider.spend - coalesce(present.spend, 0) AS added_spend,
       wider.income - coalesce(present.income, 0) AS added_income
FROM own JOIN sums wider USING (book, household_id)
LEFT JOIN (FROM sums WHERE book = 'feed') present USING (household_id)
