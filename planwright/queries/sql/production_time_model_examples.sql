SELECT id, CASE WHEN total_time IS NULL THEN 'score' WHEN order_date >= '2025-06-01' THEN 'test'
                ELSE 'train' END AS data_role,
       total_time AS actual_minutes
FROM work_items LEFT JOIN (FROM work_status WHERE state = 'LISTO' AND total_time > 0) USING (id)
