-- uses: dated_work_list
WITH freed AS (
    SELECT order_no, category, max(id) AS purged_id FROM dated_work_list GROUP BY 1, 2 HAVING bool_and(purged)
), winners AS (
    FROM converted_steps
    WHERE reject_reason IS NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY order_no, category)
)
SELECT (SELECT max(id) FROM (SELECT id FROM dated_work_list UNION ALL SELECT id FROM work_status))
           + row_number() OVER (ORDER BY turn) AS id,
       order_no, category, product_code, due_date, 'PENDIENTE' AS state, 0 AS produced_qty,
       ordered_qty AS to_produce_qty, purged_id
FROM winners JOIN freed USING (order_no, category)
