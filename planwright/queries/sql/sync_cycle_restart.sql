-- uses: dated_work_list
SELECT id, order_no, category, due_date, state, produced_qty, to_produce_qty,
       (SELECT count(*) FROM work_history h WHERE h.work_item_id = w.id) AS history_rows
FROM dated_work_list w
WHERE NOT purged
