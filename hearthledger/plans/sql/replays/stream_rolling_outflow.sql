-- uses: ledger_dedup
SELECT household_id, account_name, window_start, count(*) AS txn_count, sum(-amount) AS outflow,
       max(-amount) AS largest
FROM (SELECT *, date_trunc('week', txn_ts)::DATE - unnest([0, 7, 14, 21]) AS window_start
FROM ledger_dedup)
WHERE amount < 0 AND txn_ts IS NOT NULL AND account_name IS NOT NULL
GROUP BY 1, 2, 3
