-- uses: dated_work_list
SELECT *, row_number() OVER queue AS queue_position,
       (sum(work_seconds) OVER queue - work_seconds)::BIGINT AS seconds_ahead
FROM (
    SELECT id, coalesce(category, '') AS category, due_on,
           greatest(coalesce(to_produce_qty, 0)::BIGINT - coalesce(produced_qty, 0), 0) AS remaining_qty,
           remaining_qty * greatest(coalesce(run_time, 0), 0) AS work_seconds
    FROM dated_work_list
    WHERE state IS DISTINCT FROM 'LISTO'
)
WINDOW queue AS (PARTITION BY category ORDER BY due_on NULLS LAST, id)
