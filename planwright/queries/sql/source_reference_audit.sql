-- uses: clean_order_lines, clean_bom, catalog_items
WITH links(link, domain) AS (
    VALUES ('order_lines.order_no', 'order'), ('billing_docs.order_no', 'order'),
           ('sales_orders.customer_code', 'customer'), ('billing_lines.doc_no', 'document'),
           ('routings.process_code', 'PROCESS'), ('order_lines.product_code', 'ITEM'),
           ('routings.product_code', 'ITEM'), ('bom.product_code', 'ITEM'), ('bom.material_code', 'ITEM')
), used(link, value) AS (
    SELECT 'order_lines.order_no', order_no::VARCHAR FROM order_lines
    UNION ALL SELECT 'billing_docs.order_no', order_no::VARCHAR FROM billing_docs
    UNION ALL SELECT 'sales_orders.customer_code', rtrim(customer_code, ' ') FROM sales_orders
    UNION ALL SELECT 'billing_lines.doc_no', doc_no::VARCHAR FROM billing_lines
    UNION ALL SELECT 'routings.process_code', rtrim(process_code, ' ') FROM routings
    UNION ALL SELECT 'order_lines.product_code', product_code FROM clean_order_lines
    UNION ALL SELECT 'routings.product_code', rtrim(product_code, ' ') FROM routings
    UNION ALL SELECT 'bom.product_code', product_code FROM clean_bom
    UNION ALL SELECT 'bom.material_code', material_code FROM clean_bom
), known(domain, value) AS (
    SELECT 'order', order_no::VARCHAR FROM sales_orders
    UNION SELECT 'customer', rtrim(customer_code, ' ') FROM customers
    UNION SELECT 'document', doc_no::VARCHAR FROM billing_docs
    UNION SELECT kind, rtrim(code, ' ') FROM catalog_entries
)
SELECT l.link, count(u.link) AS total_rows, count(u.link) - count(u.value) AS null_rows,
       count(u.value) - count(k.value) AS dangling_rows,
       count(DISTINCT u.value) - count(DISTINCT k.value) AS dangling_values
FROM links l LEFT JOIN used u ON u.link = l.link LEFT JOIN known k ON k.domain = l.domain AND k.value = u.value
GROUP BY 1
