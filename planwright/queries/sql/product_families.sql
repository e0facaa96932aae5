-- uses: current_bom
WITH RECURSIVE ties AS (
    SELECT unnest([product_code, material_code]) AS a, unnest([material_code, product_code]) AS b
    FROM current_bom
    WHERE material_code IN (SELECT product_code FROM current_bom)
), kin AS (
    SELECT product_code, product_code AS relative FROM current_bom
    UNION
    SELECT product_code, b FROM kin JOIN ties ON a = relative
)
SELECT product_code, min(relative) AS family_id, count(*) AS family_size FROM kin GROUP BY 1
