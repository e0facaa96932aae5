-- uses: clean_order_lines, billed_quantities
SELECT line_seq, order_no, product_code, qty,
       least(qty, greatest(coalesce(billed_qty, 0) - coalesce(sum(qty) OVER earlier, 0), 0)) AS allocated_qty,
       qty - allocated_qty AS pending_qty
FROM clean_order_lines LEFT JOIN billed_quantities USING (order_no, product_code)
WHERE order_no IS NOT NULL AND product_code IS NOT NULL AND qty > 0
WINDOW earlier AS (PARTITION BY order_no, product_code ORDER BY line_seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
