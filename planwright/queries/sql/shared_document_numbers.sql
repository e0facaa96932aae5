SELECT d.*, count(l.doc_no) AS line_count,
       coalesce(sum(billed_qty) FILTER (isfinite(billed_qty)), 0) * billable_docs AS counted_qty
FROM (
    SELECT doc_no, count(*) AS doc_count, count(*) FILTER (doc_type IN ('F', 'N')) AS billable_docs,
           string_agg(DISTINCT doc_type, ',' ORDER BY doc_type) AS doc_types,
           count(DISTINCT order_no) FILTER (doc_type IN ('F', 'N')) AS affected_orders
    FROM billing_docs
    GROUP BY 1
    HAVING doc_count > 1 AND billable_docs > 0
) d LEFT JOIN billing_lines l ON l.doc_no = d.doc_no
GROUP BY d.doc_no, doc_count, billable_docs, doc_types, affected_orders
