-- uses: clean_order_lines
WITH quantities AS (
    SELECT order_no, product_code, coalesce(sum(qty), 0) AS qty
    FROM clean_order_lines
    WHERE product_code IS NOT NULL
    GROUP BY 1, 2
), contents AS (
    SELECT order_no, list((product_code, qty) ORDER BY product_code) AS products FROM quantities GROUP BY 1
)
SELECT order_no, rtrim(o.customer_code, ' ') AS customer_code, lag(order_no) OVER alike AS earlier_order_no,
       len(products) AS product_count, (order_ts::DATE - lag(order_ts::DATE) OVER alike)::INT AS days_since,
       days_since <= 3 AS suspect
FROM sales_orders o JOIN contents USING (order_no)
WHERE o.customer_code IS NOT NULL AND order_ts IS NOT NULL
WINDOW alike AS (PARTITION BY rtrim(o.customer_code, ' '), products ORDER BY order_ts, order_no)
QUALIFY earlier_order_no IS NOT NULL
