-- uses: pending_work
SELECT order_no, count(DISTINCT coalesce(product_code, '')) AS product_count, count(DISTINCT line_seq) AS line_count,
       count(*) AS step_rows, count(DISTINCT category) AS category_count
FROM pending_work
GROUP BY order_no
