-- uses: state_reports
SELECT work_day::DATE AS work_day, coalesce(category, '') AS category, count(*) AS open_items,
       count(*) FILTER (state = 'PAUSADO') AS paused_items
FROM state_reports
JOIN work_items ON id = work_item_id
JOIN generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-08-31', INTERVAL 1 DAY) AS days(work_day)
  ON work_day >= event_ts::DATE AND work_day < coalesce(next_ts::DATE, DATE '9999-12-31')
WHERE state <> 'LISTO'
GROUP BY 1, 2
