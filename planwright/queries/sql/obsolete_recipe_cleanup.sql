-- uses: recipe_sync
SELECT product_code, material_code, item_desc, material_qty,
       CASE WHEN NOT EXISTS (FROM clean_bom b WHERE b.product_code = r.product_code) THEN 'product_gone'
            WHEN EXISTS (FROM catalog_items WHERE code = r.material_code AND corrected_code <> code)
            THEN 'code_corrected'
            WHEN NOT EXISTS (FROM clean_bom b
                             WHERE b.product_code = r.product_code AND b.material_code = r.material_code)
            THEN 'pair_gone' ELSE 'filtered_out' END AS reason
FROM recipe_sync r
WHERE action = 'retained'
