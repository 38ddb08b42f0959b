-- uses: monthly_summary
SELECT *, (month || '-01')::DATE AS first_day FROM monthly_summary
