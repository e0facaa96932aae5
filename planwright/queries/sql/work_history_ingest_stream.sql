-- uses: distinct_reports
SELECT r.*, event_ts::DATE AS event_day,
       CASE WHEN id IS NULL THEN 'unknown_item' WHEN event_ts IS NULL THEN 'no_time' ELSE 'accepted' END AS disposition
FROM distinct_reports r LEFT JOIN work_items ON id = work_item_id
