-- uses: spend_rows
SELECT household_id, month, category, coalesce(sum(spend) FILTER (flow = 'expense'), 0) AS gross,
       coalesce(sum(amount) FILTER (flow = 'refund'), 0) AS refunds,
       count(*) FILTER (flow = 'refund') AS refund_count, gross - refunds AS net
FROM spend_rows
WHERE category IS NOT NULL
GROUP BY 1, 2, 3
