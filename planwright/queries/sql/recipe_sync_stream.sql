-- uses: recipe_sync
SELECT product_code, material_code,
       regexp_replace(item_desc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS item_desc, material_qty
FROM recipe_sync
