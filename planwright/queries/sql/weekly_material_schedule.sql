-- uses: bom_paths, open_order_backlog
WITH needs AS (
    SELECT material_code, due_ts, pending_qty * qty AS qty FROM open_order_backlog JOIN bom_paths USING (product_code)
    UNION ALL
    SELECT product_code, due_ts, pending_qty FROM open_order_backlog WHERE product_code IS NOT NULL
)
SELECT *, sum(required_qty) OVER (PARTITION BY material_code ORDER BY due_week) AS cumulative_qty
FROM (
    SELECT material_code, date_trunc('week', coalesce(due_ts::DATE, DATE '1970-01-01'))::DATE AS due_week,
           sum(qty) AS required_qty
    FROM needs
    WHERE material_code NOT IN (SELECT product_code FROM current_bom)
    GROUP BY 1, 2
)
