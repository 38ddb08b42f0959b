-- uses: refund_netting, dated_months
SELECT c.household_id, c.category, c.month, c.net AS total, avg(coalesce(b.net, 0)) AS baseline,
       count(*) AS base_months
FROM refund_netting c
JOIN dated_months m ON m.household_id = c.household_id
 AND date_diff('month', m.first_day, (c.month || '-01')::DATE) BETWEEN 1 AND 6
LEFT JOIN refund_netting b
  ON b.household_id = c.household_id AND b.category = c.category AND b.month = m.month
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3 AND c.net * count(*) > 2 * sum(coalesce(b.net, 0))
   AND (c.net - 100) * count(*) >= sum(coalesce(b.net, 0))
