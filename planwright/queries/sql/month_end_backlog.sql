-- uses: clean_order_lines
WITH months AS (
    SELECT last_day(DATE '2023-01-01' + to_months(n::INT)) AS month_end FROM range(32) AS numbers(n)
), ordered AS (
    SELECT month_end, order_no, product_code, coalesce(sum(qty), 0) AS qty
    FROM clean_order_lines JOIN sales_orders USING (order_no) JOIN months ON order_ts::DATE <= month_end
    WHERE status IN ('A', 'C') AND product_code IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT month_end, order_no, rtrim(product_code, ' ') AS product_code, sum(billed_qty) AS billed_qty
    FROM billing_docs JOIN billing_lines USING (doc_no) JOIN months ON doc_ts::DATE <= month_end
    WHERE doc_type IN ('F', 'N') AND isfinite(billed_qty)
    GROUP BY 1, 2, 3
), still_open AS (
    SELECT month_end, order_no, qty - coalesce(billed_qty, 0) AS open_qty
    FROM ordered LEFT JOIN billed USING (month_end, order_no, product_code)
    WHERE open_qty > 0
)
SELECT month_end, count(DISTINCT order_no) AS open_orders, count(order_no) AS open_pairs,
       coalesce(sum(open_qty), 0) AS pending_qty
FROM months LEFT JOIN still_open USING (month_end)
GROUP BY 1
