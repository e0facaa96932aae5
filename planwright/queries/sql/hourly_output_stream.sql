-- uses: distinct_reports
SELECT date_trunc('hour', event_ts) AS hour_start, coalesce(category, '') AS category, count(*) AS report_count,
       count(*) FILTER (state = 'LISTO') AS done_reports, coalesce(sum(produced_qty), 0)::BIGINT AS produced_qty
FROM distinct_reports LEFT JOIN work_items ON id = work_item_id
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
