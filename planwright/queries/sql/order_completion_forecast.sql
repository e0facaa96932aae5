-- uses: work_queue, distinct_reports
WITH paces AS (
    SELECT coalesce(category, '') AS category, sum(r.produced_qty::DOUBLE * greatest(run_time, 0)) AS seconds_done
    FROM distinct_reports r JOIN work_sync ON id = work_item_id
    WHERE DATE '2025-08-31' - event_ts::DATE BETWEEN 0 AND 89
    GROUP BY 1
    HAVING seconds_done > 0
), timed AS (
    SELECT order_no, q.category, nullif(due_on, DATE '1970-01-01') AS due_on,
           ceil((seconds_ahead + work_seconds) * 90::DOUBLE / seconds_done)::BIGINT AS days
    FROM work_queue q JOIN work_sync USING (id) LEFT JOIN paces p ON p.category = q.category
)
SELECT order_no, count(*) AS open_items, min(due_on) AS due_on,
       last(category ORDER BY days NULLS LAST, category) AS bottleneck,
       last(days ORDER BY days NULLS LAST) AS days_to_go,
       days_to_go + (DATE '2025-08-31' - min(due_on)) AS days_late
FROM timed
GROUP BY 1
