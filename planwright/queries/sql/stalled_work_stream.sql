-- uses: state_reports
SELECT history_id, work_item_id, state, event_ts AS stalled_since, next_ts AS resumed_ts
FROM state_reports
WHERE state <> 'LISTO' AND coalesce(next_ts, TIMESTAMP '2025-09-01') > event_ts + INTERVAL 72 HOUR
