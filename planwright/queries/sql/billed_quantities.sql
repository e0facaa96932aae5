SELECT d.order_no, rtrim(l.product_code, ' ') AS product_code,
       sum(l.billed_qty) FILTER (isfinite(l.billed_qty)) AS billed_qty, count(*) AS line_count
FROM billing_docs d JOIN billing_lines l USING (doc_no)
WHERE d.doc_type IN ('F', 'N') AND d.order_no IS NOT NULL AND l.product_code IS NOT NULL
GROUP BY 1, 2
