-- uses: bom_cycles
SELECT product_code, material_code, coalesce(material_qty, 0) AS qty
FROM current_bom
LEFT JOIN bom_cycles p ON p.code = product_code
LEFT JOIN bom_cycles m ON m.code = material_code
WHERE NOT coalesce(p.cycle_id = m.cycle_id, false)
