-- uses: distinct_reports
SELECT *, lag(state) OVER timeline AS previous_state, lead(event_ts) OVER timeline AS next_ts
FROM distinct_reports
WHERE work_item_id IS NOT NULL AND event_ts IS NOT NULL AND state IS NOT NULL
WINDOW timeline AS (PARTITION BY work_item_id ORDER BY event_ts, history_id)
