SELECT o.order_no, order_ts, doc_no, doc_ts
FROM sales_orders o
LEFT JOIN billing_docs d
       ON d.order_no = o.order_no AND doc_type = 'F' AND doc_ts BETWEEN order_ts AND order_ts + INTERVAL 720 HOUR
WHERE order_ts IS NOT NULL
