-- uses: bom_paths, routing_step_categories
WITH RECURSIVE own AS (
    SELECT product_code, coalesce(sum(run_time) FILTER (run_time > 0), 0) AS own_seconds
    FROM (FROM routing_step_categories UNION BY NAME SELECT product_code FROM current_bom)
    WHERE product_code IS NOT NULL
    GROUP BY 1
), chains AS (
    SELECT product_code, own_seconds AS seconds FROM own
    UNION
    SELECT o.product_code, o.own_seconds + c.seconds
    FROM chains c JOIN acyclic_links l ON l.material_code = c.product_code JOIN own o ON o.product_code = l.product_code
)
SELECT *, (SELECT max(seconds) FROM chains c WHERE c.product_code = own.product_code) AS path_seconds,
       (SELECT coalesce(max(depth), 0) FROM bom_paths p WHERE p.product_code = own.product_code) AS bom_depth
FROM own
