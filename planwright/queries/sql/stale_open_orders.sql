-- uses: open_order_backlog
SELECT *, if(open_lines = 0, 'nothing_to_bill', 'dormant') AS reason
FROM (
    SELECT order_no, rtrim(customer_code, ' ') AS customer_code,
           greatest(order_ts, due_ts, (SELECT max(doc_ts) FROM billing_docs d WHERE d.order_no = o.order_no))::DATE
               AS last_active_on,
           (SELECT count(*) FROM open_order_backlog b WHERE b.order_no = o.order_no) AS open_lines,
           (SELECT coalesce(sum(pending_qty), 0) FROM open_order_backlog b WHERE b.order_no = o.order_no) AS pending_qty
    FROM sales_orders o
    WHERE status = 'A' AND order_no >= 13215 AND order_no NOT IN (13344, 13388, 13427, 13433)
)
WHERE open_lines = 0 OR last_active_on IS NULL OR last_active_on < DATE '2025-02-28'
