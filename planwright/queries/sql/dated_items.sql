SELECT *,
       CASE WHEN regexp_matches(due_date, '^\d{4}-\d\d-\d\d') AND due_date NOT LIKE '0000%'
            THEN try_cast(left(due_date, 10) AS DATE) END AS due_on
FROM work_items
