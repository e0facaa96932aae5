SELECT 'work_items' AS table_name, id AS row_id, id AS work_item_id FROM work_items
UNION ALL SELECT 'work_status', id, id FROM work_status
UNION ALL SELECT 'work_history', history_id, work_item_id FROM work_history
