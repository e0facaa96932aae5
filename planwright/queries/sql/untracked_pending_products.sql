-- uses: items_after_sync
SELECT order_no, category, product_code, sum(steps)::BIGINT AS step_rows, sum(pending_qty) AS pending_qty,
       (SELECT min(id) FROM items_after_sync i WHERE i.order_no = p.order_no AND i.category = p.category) AS covering_id
FROM (
    SELECT order_no, category, coalesce(product_code, '') AS product_code, line_seq, pending_qty, count(*) AS steps
    FROM pending_work
    GROUP BY ALL
) p
WHERE NOT EXISTS (
    FROM items_after_sync i
    WHERE i.order_no = p.order_no AND i.category = p.category
      AND coalesce(rtrim(i.product_code, ' '), '') = p.product_code)
GROUP BY 1, 2, 3
