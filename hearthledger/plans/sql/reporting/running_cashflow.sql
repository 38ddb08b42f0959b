-- uses: dated_months
SELECT m.household_id, m.month, m.income - m.expenses AS net,
       sum(e.income) FILTER (year(e.first_day) = year(m.first_day)) AS ytd_income,
       sum(e.expenses) FILTER (year(e.first_day) = year(m.first_day)) AS ytd_spend,
       sum(e.income - e.expenses) AS cumulative_net,
       avg(e.expenses) FILTER (date_diff('month', e.first_day, m.first_day) <= 2) AS avg_spend_3m,
       m.expenses - max(e.expenses) FILTER (date_diff('month', e.first_day, m.first_day) = 1)
         AS spend_change
FROM dated_months m JOIN dated_months e ON e.household_id = m.household_id AND e.month <= m.month
GROUP BY m.household_id, m.month, m.income, m.expenses
