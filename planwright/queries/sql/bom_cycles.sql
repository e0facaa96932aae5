-- uses: bom_reach
SELECT a.product_code AS code, min(a.material_code) AS cycle_id, count(*) AS cycle_size
FROM bom_reach a JOIN bom_reach b ON b.product_code = a.material_code AND b.material_code = a.product_code
GROUP BY 1
