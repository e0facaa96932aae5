-- uses: purge_archive
SELECT table_name, coalesce(sum(archived_rows), 0)::BIGINT AS rows_deleted
FROM (VALUES ('work_items'), ('work_status'), ('work_history')) AS purged(table_name)
LEFT JOIN purge_archive USING (table_name)
GROUP BY 1
