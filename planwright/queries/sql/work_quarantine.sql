-- uses: judged_steps
SELECT line_seq, order_no, raw_product AS product_code, raw_process AS process_code, category, reject_reason,
       count(*) AS steps
FROM judged_steps
WHERE outcome = 'rejected'
GROUP BY 1, 2, 3, 4, 5, 6
