SELECT from_category, to_category, count(*) AS handoffs, count(*) - count(*) FILTER (hours >= 0) AS overlapping,
       avg(hours) FILTER (hours >= 0) AS mean_wait_hours
FROM (
    SELECT lag(category) OVER flow AS from_category, category AS to_category,
           (epoch_us(started) - epoch_us(lag(finished) OVER flow)) / 3600e6 AS hours
    FROM (
        SELECT id, order_no, coalesce(category, '') AS category, min(event_ts) AS started,
               min(event_ts) FILTER (state = 'LISTO') AS finished
        FROM work_items JOIN work_history ON work_item_id = id
        WHERE event_ts IS NOT NULL
        GROUP BY 1, 2, 3
    )
    WINDOW flow AS (PARTITION BY order_no ORDER BY started, id)
)
WHERE from_category IS NOT NULL
GROUP BY 1, 2
