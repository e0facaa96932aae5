-- uses: open_order_backlog
SELECT line_seq, order_no, product_code, billed_qty, pending_qty FROM open_order_backlog
