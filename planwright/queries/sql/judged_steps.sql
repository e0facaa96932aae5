-- uses: converted_steps
SELECT *, CASE WHEN EXISTS (FROM work_items i WHERE i.order_no = s.order_no AND i.category = s.category)
                 OR turn > min(turn) FILTER (reject_reason IS NULL) OVER (PARTITION BY order_no, category)
               THEN 'duplicate'
               WHEN reject_reason IS NOT NULL THEN 'rejected' ELSE 'inserted' END AS outcome
FROM converted_steps s
