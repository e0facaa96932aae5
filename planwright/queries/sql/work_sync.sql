-- uses: items_after_sync
SELECT i.*, CASE WHEN s.id IS NULL THEN 'PENDIENTE' ELSE s.state END AS state,
       CASE WHEN s.produced_qty IS NULL OR s.to_produce_qty IS NULL THEN 0 ELSE s.produced_qty END AS produced_qty,
       CASE WHEN s.produced_qty IS NULL OR s.to_produce_qty IS NULL THEN i.ordered_qty
            ELSE s.to_produce_qty END AS to_produce_qty
FROM items_after_sync i LEFT JOIN work_status s ON s.id = i.id
