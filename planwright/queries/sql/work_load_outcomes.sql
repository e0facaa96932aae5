-- uses: judged_steps
SELECT line_seq, order_no, raw_product AS product_code, raw_process AS process_code, category, outcome
FROM judged_steps
