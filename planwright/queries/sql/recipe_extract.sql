-- uses: clean_bom, catalog_items
SELECT *, CASE WHEN product_code IS NULL THEN 'null_product'
               WHEN length(product_code) > 255 OR length(material_code) > 255 THEN 'code_too_long'
               WHEN abs(material_qty) >= '9999999.9995'::DOUBLE THEN 'qty_overflow' END AS reject_reason
FROM (
    SELECT src_seq, product_code, coalesce(corrected_code, code) AS material_code,
           description AS item_desc, material_qty
    FROM clean_bom b JOIN catalog_items i ON i.code = b.material_code
    WHERE contains(upper(description), 'PLACA') AND NOT contains(upper(description), 'ADHESIVO')
)
