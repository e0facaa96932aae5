-- uses: recipe_extract
SELECT src_seq, product_code, material_code, item_desc, material_qty::VARCHAR::DECIMAL(10, 3) AS material_qty,
       regexp_replace(item_desc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_desc
FROM recipe_extract
WHERE reject_reason IS NULL
