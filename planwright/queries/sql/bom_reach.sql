-- uses: current_bom
WITH RECURSIVE reach AS (
    SELECT product_code, material_code FROM current_bom
    UNION
    SELECT r.product_code, b.material_code FROM reach r JOIN current_bom b ON b.product_code = r.material_code
)
SELECT * FROM reach
