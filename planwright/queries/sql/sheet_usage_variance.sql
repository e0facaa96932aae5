-- uses: recipe_dedupe
SELECT *, sheets_used / nullif(sheets_expected, 0) AS usage_ratio
FROM (
    SELECT rtrim(sheet, ' ') AS sheet, count(*) AS item_count,
           count(*) FILTER (material_qty IS NULL) AS off_recipe_items,
           coalesce(sum(sheets_used) FILTER (material_qty IS NOT NULL), 0)::BIGINT AS sheets_used,
           coalesce(sum(produced_qty::DECIMAL(20, 0) * material_qty), 0)::DOUBLE AS sheets_expected
    FROM work_status s
    JOIN work_items i USING (id)
    LEFT JOIN recipe_dedupe r ON r.product_code = rtrim(i.product_code, ' ') AND r.material_code = rtrim(s.sheet, ' ')
    WHERE sheet IS NOT NULL AND sheets_used IS NOT NULL AND produced_qty IS NOT NULL
    GROUP BY 1
)
