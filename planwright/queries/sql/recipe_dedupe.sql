SELECT *, count(*) OVER same_key - 1 AS removed_rows
FROM (
    SELECT rtrim(product_code, ' ') AS product_code, rtrim(material_code, ' ') AS material_code, item_desc, material_qty
    FROM recipes
)
WINDOW same_key AS (PARTITION BY product_code, material_code)
QUALIFY row_number() OVER (same_key ORDER BY item_desc NULLS FIRST, material_qty NULLS FIRST) = 1
