SELECT src_seq, rtrim(product_code, ' ') AS product_code, rtrim(material_code, ' ') AS material_code,
       CASE WHEN isfinite(material_qty) THEN material_qty END AS material_qty
FROM bom
