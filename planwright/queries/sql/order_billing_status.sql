-- uses: clean_order_lines, billed_quantities
SELECT * EXCLUDE (was_ordered), ordered_qty - billed_qty AS balance,
       CASE WHEN NOT was_ordered THEN 'not_ordered' WHEN abs(balance) <= 0.000001 THEN 'complete'
            WHEN balance < 0 THEN 'over_billed' WHEN billed_qty <= 0.000001 THEN 'unbilled'
            ELSE 'partly_billed' END AS billing_status
FROM (
    SELECT order_no, product_code, coalesce(sum(qty), 0) AS ordered_qty, coalesce(sum(billed_qty), 0) AS billed_qty,
           count(line_seq) > 0 AS was_ordered
    FROM (FROM clean_order_lines UNION ALL BY NAME FROM billed_quantities)
    WHERE order_no IS NOT NULL AND product_code IS NOT NULL
    GROUP BY 1, 2
)
