-- uses: monthly_summary
SELECT h.household_id, count(month) AS months, coalesce(sum(income), 0) AS total_income,
       coalesce(sum(expenses), 0) AS total_spend, total_income - total_spend AS net,
       total_income::DOUBLE / greatest(months, 1) AS avg_income,
       total_spend::DOUBLE / greatest(months, 1) AS avg_spend,
       net::DOUBLE / greatest(months, 1) AS avg_net,
       CASE WHEN total_income > 0 THEN (100 * net)::DOUBLE / total_income::DOUBLE ELSE 0 END
         AS savings_rate
FROM households h LEFT JOIN monthly_summary m ON m.household_id = h.household_id
  AND month <> '2026-07'
GROUP BY 1
