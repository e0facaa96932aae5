SELECT strftime(order_ts, '%Y-%m') AS order_month, count(*) AS order_count, count(invoiced_on) AS invoiced_orders,
       count(*) FILTER (invoiced_on > due_ts::DATE) AS late_orders,
       quantile_cont(invoiced_on - order_ts::DATE, 0.5) AS median_days,
       quantile_cont(invoiced_on - order_ts::DATE, 0.9) AS p90_days
FROM (
    SELECT *, (SELECT min(doc_ts)::DATE FROM billing_docs d
               WHERE d.order_no = o.order_no AND doc_type = 'F' AND doc_ts >= o.order_ts) AS invoiced_on
    FROM sales_orders o
    WHERE order_ts IS NOT NULL
)
GROUP BY 1
