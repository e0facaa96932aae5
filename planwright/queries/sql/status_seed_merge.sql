SELECT id, CASE action WHEN 'insert' THEN 'PENDIENTE' ELSE state END AS state,
       CASE action WHEN 'unchanged' THEN produced_qty ELSE 0 END AS produced_qty,
       CASE action WHEN 'unchanged' THEN to_produce_qty ELSE ordered_qty END AS to_produce_qty,
       sheet, sheets_used, total_time, notes, user_name, action
FROM (
    SELECT coalesce(s.id, i.id) AS id, s.* EXCLUDE (id), i.ordered_qty,
           CASE WHEN s.id IS NULL THEN 'insert'
                WHEN i.id IS NOT NULL AND (produced_qty IS NULL OR to_produce_qty IS NULL) THEN 'reset'
                ELSE 'unchanged' END AS action
    FROM work_status s FULL JOIN work_items i ON i.id = s.id
)
