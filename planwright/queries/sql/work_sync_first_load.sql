-- uses: converted_steps
SELECT row_number() OVER (ORDER BY turn) AS id, * EXCLUDE (line_seq, raw_product, raw_process, turn, reject_reason),
       'PENDIENTE' AS state, 0 AS produced_qty, ordered_qty AS to_produce_qty, NULL::VARCHAR AS sheet,
       NULL::INT AS sheets_used, NULL::DECIMAL(10, 2) AS total_time, NULL::VARCHAR AS notes, NULL::VARCHAR AS user_name
FROM (
    FROM converted_steps
    WHERE reject_reason IS NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY order_no, category)
)
