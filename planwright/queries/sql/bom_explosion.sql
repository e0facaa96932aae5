-- uses: bom_paths
SELECT product_code, material_code, sum(qty) AS total_qty, count(*) AS path_count,
       min(depth) AS min_depth, max(depth) AS max_depth
FROM bom_paths
WHERE material_code NOT IN (SELECT product_code FROM acyclic_links)
GROUP BY 1, 2
