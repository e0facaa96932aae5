-- uses: dated_work_list, status_seed_merge, recipe_sync
WITH accounts(table_name, rows_before, rows_inserted, rows_updated, rows_deleted) AS (
    SELECT 'work_items', (SELECT count(*) FROM work_items), count(*) FILTER (is_new), 0, count(*) FILTER (purged)
    FROM dated_work_list
    UNION ALL
    SELECT 'work_status', (SELECT count(*) FROM work_status), count(*) FILTER (id NOT IN (SELECT id FROM work_status)),
           (SELECT count(*) FROM status_seed_merge WHERE action = 'reset'), count(*) FILTER (purged)
    FROM dated_work_list
    UNION ALL
    SELECT 'work_history', count(*), 0, 0,
           count(*) FILTER (work_item_id IN (SELECT id FROM dated_work_list WHERE purged))
    FROM work_history
    UNION ALL
    SELECT 'recipes', (SELECT count(*) FROM recipes), count(*) FILTER (action = 'insert'),
           count(*) FILTER (action = 'update'), (SELECT coalesce(sum(removed_rows), 0)::BIGINT FROM recipe_dedupe)
    FROM recipe_sync
)
SELECT *, rows_before + rows_inserted - rows_deleted AS rows_after FROM accounts
