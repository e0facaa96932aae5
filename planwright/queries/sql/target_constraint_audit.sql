-- uses: dated_items
WITH recipe_keys AS (
    SELECT rtrim(product_code, ' ') AS key_1, rtrim(material_code, ' ') AS key_2, count(*) AS row_count
    FROM recipes
    GROUP BY 1, 2
)
SELECT 'item_key_repeated' AS rule, order_no::VARCHAR AS key_1, coalesce(category, '') AS key_2, count(*) AS row_count
FROM work_items GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'item_bad_date', id::VARCHAR, '', 1 FROM dated_items WHERE due_date IS NOT NULL AND due_on IS NULL
UNION ALL
SELECT 'item_without_status', id::VARCHAR, '', 1 FROM work_items ANTI JOIN work_status USING (id)
UNION ALL
SELECT 'status_without_item', id::VARCHAR, '', 1 FROM work_status ANTI JOIN work_items USING (id)
UNION ALL
SELECT 'history_without_item', coalesce(work_item_id::VARCHAR, ''), '', count(*)
FROM work_history ANTI JOIN work_items ON id = work_item_id GROUP BY ALL
UNION ALL
SELECT 'history_id_repeated', history_id::VARCHAR, '', count(*) FROM work_history GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'recipe_key_repeated', * FROM recipe_keys WHERE row_count > 1
UNION ALL
SELECT 'recipe_code_too_long', * FROM recipe_keys WHERE length(key_1) > 255 OR length(key_2) > 255
