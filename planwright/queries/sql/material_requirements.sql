-- uses: bom_paths, open_order_backlog
WITH demand AS (
    SELECT product_code, sum(pending_qty) AS units FROM open_order_backlog WHERE product_code IS NOT NULL GROUP BY 1
), needs(code, direct, dependent, depth) AS (
    SELECT product_code, units, 0, 0 FROM demand
    UNION ALL
    SELECT material_code, 0, units * qty, depth FROM demand JOIN bom_paths USING (product_code)
)
SELECT code, sum(direct) AS direct_qty, sum(dependent) AS dependent_qty, direct_qty + dependent_qty AS gross_qty,
       max(depth) AS planning_level
FROM needs
GROUP BY 1
