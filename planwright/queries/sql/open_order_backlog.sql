-- uses: clean_order_lines, billed_quantities
SELECT l.line_seq, l.order_no, rtrim(o.customer_code, ' ') AS customer_code, o.order_ts, o.due_ts, l.product_code,
       l.qty AS ordered_qty, b.billed_qty, l.qty - coalesce(b.billed_qty, 0) AS pending_qty, l.unit_price
FROM clean_order_lines l
JOIN sales_orders o ON o.order_no = l.order_no
LEFT JOIN billed_quantities b ON b.order_no = l.order_no AND b.product_code = l.product_code
WHERE o.status = 'A' AND l.order_no >= 13215 AND l.order_no NOT IN (13344, 13388, 13427, 13433)
  AND l.qty - coalesce(b.billed_qty, 0) > 0
