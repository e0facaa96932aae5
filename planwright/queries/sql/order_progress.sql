SELECT order_no, count(*) AS item_count, count(*) FILTER (state = 'LISTO') AS done_items,
       count(*) FILTER (s.id IS NULL) AS untracked_items,
       sum(coalesce(to_produce_qty, ordered_qty, 0))::BIGINT AS target_qty,
       sum(coalesce(s.produced_qty, 0))::BIGINT AS produced_qty,
       sum(coalesce(s.produced_qty, 0)) / nullif(target_qty, 0) AS progress,
       coalesce(string_agg(DISTINCT category, ',' ORDER BY category) FILTER (state IS DISTINCT FROM 'LISTO'), '')
           AS open_categories
FROM work_items i LEFT JOIN work_status s ON s.id = i.id
GROUP BY 1
