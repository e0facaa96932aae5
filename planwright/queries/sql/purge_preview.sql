-- uses: dated_items
SELECT i.id, due_on,
       CASE WHEN due_date IS NULL THEN 'keep_no_date' WHEN due_on IS NULL THEN 'keep_bad_date'
            WHEN due_on >= DATE '2025-02-28' THEN 'keep_recent' WHEN s.id IS NULL THEN 'purge_untracked'
            WHEN s.state = 'LISTO' THEN 'purge_done' ELSE 'keep_unfinished' END AS verdict,
       (SELECT count(*) FROM work_history h WHERE h.work_item_id = i.id) AS history_rows
FROM dated_items i LEFT JOIN work_status s ON s.id = i.id
