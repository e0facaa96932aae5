-- uses: pending_work
SELECT *, sum(load_hours) OVER (PARTITION BY category ORDER BY due_week) AS cumulative_hours
FROM (
    SELECT category, date_trunc('week', coalesce(due_ts::DATE, DATE '1970-01-01'))::DATE AS due_week,
           count(*) AS step_rows, count(DISTINCT order_no) AS order_count,
           count(*) FILTER (run_time IS NULL) AS untimed_rows,
           sum(pending_qty * coalesce(run_time, 0)) / 3600 AS load_hours
    FROM pending_work
    GROUP BY 1, 2
)
