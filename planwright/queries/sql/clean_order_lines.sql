SELECT line_seq, order_no, rtrim(product_code, ' ') AS product_code, product_detail,
       CASE WHEN isfinite(qty) THEN qty END AS qty,
       CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
FROM order_lines
