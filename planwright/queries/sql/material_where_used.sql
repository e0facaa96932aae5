-- uses: bom_reach, open_order_backlog
SELECT m.material_code, direct_users, count(DISTINCT r.product_code) AS all_users, count(line_seq) AS open_lines,
       count(DISTINCT order_no) AS open_orders
FROM (
    SELECT material_code, count(*) FILTER (product_code <> material_code) AS direct_users FROM current_bom GROUP BY 1
) m
LEFT JOIN bom_reach r ON r.material_code = m.material_code AND r.product_code <> m.material_code
LEFT JOIN open_order_backlog b ON b.product_code = r.product_code
GROUP BY 1, 2
