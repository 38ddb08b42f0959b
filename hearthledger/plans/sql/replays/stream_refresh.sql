-- uses: valid_exports, export_months
SELECT * FROM export_months WHERE export_id IN (SELECT export_id FROM valid_exports WHERE age = 1)
