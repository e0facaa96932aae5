-- uses: judged_steps
SELECT *, false AS is_new FROM work_items
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM (SELECT id FROM work_items UNION ALL SELECT id FROM work_status))
           + row_number() OVER (ORDER BY turn) AS id,
       * EXCLUDE (line_seq, raw_product, raw_process, turn, reject_reason, outcome), true AS is_new
FROM judged_steps
WHERE outcome = 'inserted'
