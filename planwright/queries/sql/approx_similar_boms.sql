-- uses: current_bom
WITH members AS (
    SELECT product_code, material_code, count(*) OVER (PARTITION BY product_code) AS size
    FROM current_bom
    QUALIFY size >= 3
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS shared_materials,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.material_code = b.material_code AND a.product_code < b.product_code
GROUP BY 1, 2, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
