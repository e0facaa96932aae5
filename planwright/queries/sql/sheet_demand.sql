-- uses: open_order_backlog, recipe_sync
SELECT material_code, coalesce(strftime(due_ts, '%Y-%m'), '1970-01') AS due_month,
       sum(pending_qty * coalesce(material_qty, 0)) AS sheets_needed, count(*) AS line_count,
       count(DISTINCT order_no) AS order_count, count(*) FILTER (material_qty IS NULL) AS lines_without_qty
FROM open_order_backlog JOIN recipe_sync USING (product_code)
WHERE action <> 'retained'
GROUP BY 1, 2
