-- uses: distinct_reports
SELECT work_item_id,
       coalesce(last(state ORDER BY event_ts, history_id) FILTER (state IS NOT NULL), 'PENDIENTE') AS state,
       coalesce(sum(produced_qty), 0)::BIGINT AS produced_qty, count(*) AS report_count,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM distinct_reports
WHERE work_item_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1
