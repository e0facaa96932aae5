-- uses: open_order_backlog, recipe_extract
FROM (
    SELECT product_code, EXISTS (FROM catalog_items WHERE code = b.product_code) AS has_entry,
           EXISTS (FROM routings r WHERE rtrim(r.product_code, ' ') = b.product_code AND process_code IS NOT NULL)
               AS has_routing,
           EXISTS (FROM recipe_extract e WHERE e.product_code = b.product_code AND reject_reason IS NULL) AS has_recipe,
           count(*) AS line_count, sum(pending_qty) AS pending_qty, min(due_ts) AS first_due_ts
    FROM open_order_backlog b
    WHERE product_code IS NOT NULL
    GROUP BY 1
)
WHERE NOT (has_entry AND has_routing AND has_recipe)
