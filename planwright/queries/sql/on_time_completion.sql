-- uses: dated_items
SELECT ['detail', 'category', NULL, 'total'][grouping(kind, month) + 1] AS grain,
       coalesce(kind, 'ALL') AS category, coalesce(month, 'ALL') AS due_month, count(*) AS item_count,
       count(days_late) AS finished_items, count(*) FILTER (days_late <= 0) AS on_time_items,
       on_time_items / nullif(item_count, 0) AS on_time_rate, avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM (
    SELECT coalesce(category, '') AS kind, strftime(due_on, '%Y-%m') AS month,
           (SELECT min(event_ts)::DATE FROM work_history WHERE work_item_id = id AND state = 'LISTO') - due_on
               AS days_late
    FROM dated_items
    WHERE due_on > DATE '1970-01-01' AND due_on < DATE '2025-08-31'
)
GROUP BY ROLLUP (kind, month)
