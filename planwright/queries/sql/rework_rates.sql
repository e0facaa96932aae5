-- uses: distinct_reports
SELECT coalesce(category, '') AS category, strftime(finished_ts, '%Y-%m') AS finish_month,
       count(DISTINCT id) AS finished_items,
       count(DISTINCT id) FILTER (is_later AND state <> 'LISTO') AS reopened_items,
       reopened_items / finished_items AS rework_rate,
       coalesce(sum(produced_qty) FILTER (is_later), 0)::BIGINT AS later_qty
FROM (
    SELECT *, min(event_ts) FILTER (state = 'LISTO') OVER item AS finished_ts,
           count(*) FILTER (state = 'LISTO')
               OVER (item ORDER BY event_ts, history_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
               AS is_later
    FROM distinct_reports
    WHERE event_ts IS NOT NULL
    WINDOW item AS (PARTITION BY work_item_id)
) JOIN work_items ON id = work_item_id
WHERE finished_ts IS NOT NULL
GROUP BY 1, 2
