-- uses: open_order_backlog, recipe_sync, supply_lines
WITH needs AS (
    SELECT material_code, order_no,
           sum(sum(pending_qty * material_qty))
               OVER (PARTITION BY material_code ORDER BY due_ts NULLS LAST, order_no) AS needed
    FROM open_order_backlog JOIN recipe_sync USING (product_code)
    WHERE action <> 'retained' AND material_qty > 0
    GROUP BY material_code, order_no, due_ts
), supplies AS (
    SELECT code, day, sum(qty) OVER (PARTITION BY code ORDER BY day) AS supplied FROM supply_lines WHERE day IS NOT NULL
), covered AS (
    SELECT order_no, material_code, min(day) AS covered_on
    FROM needs LEFT JOIN supplies ON code = material_code AND supplied + 0.000001 >= needed
    GROUP BY 1, 2
)
SELECT order_no, count(*) AS material_count, count(*) - count(covered_on) AS short_materials,
       CASE WHEN short_materials = 0 THEN max(covered_on) END AS release_date,
       first(material_code ORDER BY covered_on DESC NULLS FIRST, material_code) AS limiting_material
FROM covered
GROUP BY 1
