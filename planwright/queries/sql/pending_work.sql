-- uses: open_order_backlog, routing_step_categories
SELECT b.line_seq, b.order_no, o.status, b.order_ts, b.due_ts, o.order_note, b.product_code,
       b.ordered_qty, b.billed_qty, b.pending_qty, b.unit_price, l.product_detail, c.customer_name,
       s.process_code, coalesce(s.category, 'OTRO') AS category, s.process_desc, s.run_time
FROM open_order_backlog b
JOIN sales_orders o ON o.order_no = b.order_no
JOIN order_lines l ON l.line_seq = b.line_seq
LEFT JOIN customers c ON rtrim(c.customer_code, ' ') = b.customer_code
LEFT JOIN routing_step_categories s ON s.product_code = b.product_code
