-- uses: current_bom
SELECT product_code, min(product_code) OVER same AS group_id, count(*) OVER same AS group_size, len(codes) AS materials
FROM (SELECT product_code, list(material_code ORDER BY material_code) AS codes FROM current_bom GROUP BY 1)
WINDOW same AS (PARTITION BY codes)
QUALIFY group_size > 1
