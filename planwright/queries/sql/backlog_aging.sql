-- uses: open_order_backlog
SELECT coalesce(customer_code, '') AS customer_code,
       CASE WHEN days IS NULL THEN 'no_date' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN 'days_1_30'
            WHEN days <= 90 THEN 'days_31_90' WHEN days <= 180 THEN 'days_91_180' ELSE 'over_180' END AS age_band,
       count(DISTINCT order_no) AS order_count, count(*) AS line_count, sum(pending_qty) AS pending_qty,
       sum(pending_qty * coalesce(unit_price, 0)) AS pending_value
FROM (SELECT *, DATE '2025-08-31' - due_ts::DATE AS days FROM open_order_backlog)
GROUP BY 1, 2
