-- uses: dated_items
SELECT id, CASE WHEN due_on < DATE '2025-06-01' THEN 'train' WHEN due_on <= DATE '2025-08-30' THEN 'test'
                ELSE 'score' END AS data_role,
       CASE WHEN data_role <> 'score' THEN NOT EXISTS (
           FROM work_history WHERE work_item_id = id AND state = 'LISTO' AND event_ts::DATE <= due_on) END AS is_late
FROM dated_items
WHERE due_on > DATE '1970-01-01'
  AND regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND try_cast(left(order_date, 10) AS DATE) > DATE '1970-01-01'
