-- uses: clean_bom
SELECT product_code, material_code, material_qty, src_seq, count(*) OVER pair AS entry_count
FROM clean_bom
WHERE product_code IS NOT NULL AND material_code IS NOT NULL
WINDOW pair AS (PARTITION BY product_code, material_code)
QUALIFY src_seq = max(src_seq) OVER pair
