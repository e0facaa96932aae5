WITH finished AS (
    SELECT *, total_time > 0 AND produced_qty > 0 AND run_time > 0 AS timed
    FROM work_items JOIN work_status USING (id)
    WHERE state = 'LISTO'
)
SELECT *, standard_hours / worked_hours / (sum(standard_hours) OVER peers / sum(worked_hours) OVER peers)
              AS relative_pace
FROM (
    SELECT coalesce(category, '') AS category, coalesce(user_name, '') AS user_name, count(*) AS item_count,
           count(*) FILTER (timed) AS timed_items,
           sum(produced_qty::DOUBLE * run_time) FILTER (timed) / 3600 AS standard_hours,
           (sum(total_time) FILTER (timed))::DOUBLE / 60 AS worked_hours
    FROM finished
    GROUP BY 1, 2
)
WINDOW peers AS (PARTITION BY category)
