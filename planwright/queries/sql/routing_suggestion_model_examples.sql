-- uses: catalog_items, clean_order_lines, routing_step_categories
SELECT code AS product_code, wanted AS category,
       CASE WHEN count(s.category) = 0 THEN 'score' WHEN regexp_matches(code, '[0-9]$') THEN 'test'
            ELSE 'train' END AS data_role,
       bool_or(s.category = wanted) AS has_step
FROM (
    SELECT DISTINCT code, unnest((SELECT list(category) FROM step_keywords WHERE category <> 'OTRO')) AS wanted
    FROM catalog_items SEMI JOIN clean_order_lines ON product_code = code
) LEFT JOIN routing_step_categories s ON s.product_code = code
GROUP BY code, wanted
