-- uses: accepted_entries, recipe_dedupe
SELECT product_code, material_code, s.item_desc AS old_desc, n.item_desc AS new_desc,
       s.material_qty AS old_qty, n.material_qty AS new_qty,
       regexp_replace(s.item_desc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') IS DISTINCT FROM n.bare_desc
           AS desc_changed,
       s.material_qty IS DISTINCT FROM n.material_qty AS qty_changed,
       CASE WHEN s.removed_rows IS NULL THEN 'insert' WHEN n.src_seq IS NULL THEN 'retained'
            WHEN desc_changed OR qty_changed THEN 'update' ELSE 'unchanged' END AS action
FROM recipe_dedupe s
FULL JOIN (
    FROM accepted_entries
    QUALIFY row_number() OVER (PARTITION BY product_code, material_code ORDER BY src_seq DESC, item_desc DESC) = 1
) n USING (product_code, material_code)
