-- uses: work_rows, purge_preview
SELECT table_name, strftime(due_on, '%Y-%m') AS due_month, count(*) AS archived_rows, count(DISTINCT id) AS item_count
FROM work_rows JOIN purge_preview ON id = work_item_id
WHERE verdict LIKE 'purge%'
GROUP BY 1, 2
