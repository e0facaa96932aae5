-- uses: recipe_dedupe
SELECT material_code, strftime(doc_ts, '%Y-%m') AS month, sum(billed_qty * coalesce(material_qty, 0)) AS sheets
FROM billing_docs
JOIN billing_lines l USING (doc_no)
JOIN recipe_dedupe r ON r.product_code = rtrim(l.product_code, ' ')
WHERE doc_type IN ('F', 'N') AND order_no IS NOT NULL AND isfinite(billed_qty)
GROUP BY 1, 2
