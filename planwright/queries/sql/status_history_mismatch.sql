-- uses: work_status_stream
SELECT s.id, s.state, coalesce(h.state, 'PENDIENTE') AS history_state, s.produced_qty,
       coalesce(h.produced_qty, 0) AS history_qty, s.state IS DISTINCT FROM history_state AS state_differs,
       coalesce(s.produced_qty, 0) <> history_qty AS qty_differs
FROM work_status s LEFT JOIN work_status_stream h ON h.work_item_id = s.id
WHERE state_differs OR qty_differs
