-- uses: cashflow_kpis
SELECT household_id, month, income, expenses, income - expenses AS net,
       income >= expenses AS surplus,
       month <> '2026-07' AS completed, avg_income, avg_spend
FROM monthly_summary JOIN cashflow_kpis USING (household_id)
