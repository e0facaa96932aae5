-- uses: compared_recipes
SELECT product_code, material_code, product_code || ':' || material_code AS key_label, action,
       old_desc, new_desc, old_qty, new_qty,
       action = 'insert' OR desc_changed AS desc_changed, action = 'insert' OR qty_changed AS qty_changed
FROM compared_recipes
WHERE action IN ('insert', 'update')
