SELECT DISTINCT * FROM work_history
