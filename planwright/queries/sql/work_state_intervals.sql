-- uses: state_reports
SELECT work_item_id, interval_no, state, min(event_ts) AS from_ts,
       lead(min(event_ts)) OVER (PARTITION BY work_item_id ORDER BY interval_no) AS to_ts,
       count(*) AS report_count, coalesce(sum(produced_qty), 0)::BIGINT AS produced_qty
FROM (
    SELECT *, count(*) FILTER (state IS DISTINCT FROM previous_state)
                  OVER (PARTITION BY work_item_id ORDER BY event_ts, history_id) AS interval_no
    FROM state_reports
)
GROUP BY 1, 2, 3
