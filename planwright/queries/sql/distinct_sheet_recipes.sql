-- uses: recipe_extract
SELECT DISTINCT product_code, material_code, item_desc, material_qty FROM recipe_extract
