-- uses: monthly_sheet_usage
SELECT material_code, month AS forecast_month, coalesce(sheets, 0) AS actual_sheets
FROM (SELECT DISTINCT material_code, unnest(['2025-06', '2025-07', '2025-08']) AS month FROM recipe_dedupe)
LEFT JOIN monthly_sheet_usage USING (material_code, month)
