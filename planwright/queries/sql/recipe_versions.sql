-- uses: accepted_entries
SELECT product_code, material_code, row_number() OVER versions AS version_no, bare_desc AS item_desc, material_qty,
       src_seq AS from_seq, lead(src_seq) OVER versions AS to_seq
FROM (
    FROM accepted_entries
    WINDOW entries AS (PARTITION BY product_code, material_code ORDER BY src_seq, bare_desc)
    QUALIFY row_number() OVER entries = 1 OR lag(bare_desc) OVER entries IS DISTINCT FROM bare_desc
         OR lag(material_qty) OVER entries IS DISTINCT FROM material_qty
)
WINDOW versions AS (PARTITION BY product_code, material_code ORDER BY src_seq, bare_desc)
