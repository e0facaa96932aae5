-- uses: acyclic_links
WITH RECURSIVE paths AS (
    SELECT *, 1 AS depth FROM acyclic_links
    UNION ALL
    SELECT p.product_code, l.material_code, p.qty * l.qty, depth + 1
    FROM paths p JOIN acyclic_links l ON l.product_code = p.material_code
)
SELECT * FROM paths
