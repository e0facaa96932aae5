-- uses: clean_order_lines
WITH checked AS (
    SELECT i.id, i.order_no, o.order_no IS NULL AS order_missing,
           o.order_no IS NOT NULL AND o.status IS DISTINCT FROM 'A' AS order_not_open,
           o.order_no IS NOT NULL AND left(i.due_date, 10) IS DISTINCT FROM
               coalesce(strftime(o.due_ts, '%Y-%m-%d'), '1970-01-01') AS due_date_changed,
           o.order_no IS NOT NULL AND count(l.line_seq) = 0 AS line_missing,
           o.order_no IS NOT NULL AND count(l.line_seq) > 0
               AND count(*) FILTER (trunc(coalesce(l.qty, 0)) = i.ordered_qty) = 0 AS quantity_changed
    FROM work_items i
    LEFT JOIN sales_orders o ON o.order_no = i.order_no
    LEFT JOIN clean_order_lines l
           ON l.order_no = i.order_no AND coalesce(l.product_code, '') = coalesce(rtrim(i.product_code, ' '), '')
    GROUP BY i.id, i.order_no, i.due_date, o.order_no, o.status, o.due_ts
)
SELECT id, finding, order_no
FROM checked
UNPIVOT (applies FOR finding IN (order_missing, order_not_open, due_date_changed, line_missing, quantity_changed))
WHERE applies
