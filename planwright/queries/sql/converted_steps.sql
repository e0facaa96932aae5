-- uses: pending_work
SELECT *, CASE WHEN ordered_qty IS NULL THEN 'ordered_qty' WHEN billed_qty IS NULL THEN 'billed_qty'
               WHEN pending_qty IS NULL THEN 'pending_qty' WHEN unit_price IS NULL THEN 'unit_price'
               WHEN run_time IS NULL THEN 'run_time' END AS reject_reason
FROM (
    SELECT line_seq, order_no, status,
           coalesce(strftime(order_ts, '%Y-%m-%d'), '1970-01-01') AS order_date,
           coalesce(strftime(due_ts, '%Y-%m-%d'), '1970-01-01') AS due_date,
           coalesce(order_note, '') AS order_note, coalesce(product_code, '') AS product_code,
           try_cast(trunc(coalesce(ordered_qty, 0)) AS INT) AS ordered_qty,
           try_cast(trunc(coalesce(billed_qty, 0)) AS INT) AS billed_qty,
           try_cast(trunc(coalesce(pending_qty, 0)) AS INT) AS pending_qty,
           try_cast(coalesce(unit_price, 0)::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
           coalesce(product_detail, '') AS product_detail, coalesce(customer_name, '') AS customer_name,
           regexp_replace(coalesce(process_code, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS process_code,
           category,
           nullif(regexp_replace(process_desc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS process_desc,
           try_cast(trunc(coalesce(run_time, 0)) AS INT) AS run_time,
           p.product_code AS raw_product, p.process_code AS raw_process,
           row_number() OVER (
               ORDER BY order_no, p.product_code NULLS FIRST, p.process_code NULLS FIRST, line_seq) AS turn
    FROM pending_work p
)
