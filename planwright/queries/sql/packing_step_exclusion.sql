-- uses: judged_steps
WITH reclassified AS (
    SELECT order_no, turn, reject_reason,
           CASE (SELECT arg_min(keyword, place) FROM step_keywords WHERE contains(upper(s.process_desc), keyword))
               WHEN 'EMBAL' THEN 'EMBALADO' ELSE s.category END AS category
    FROM converted_steps s
), trial AS (
    SELECT category,
           CASE WHEN category = 'EMBALADO' THEN 'excluded'
                WHEN EXISTS (FROM work_items i WHERE i.order_no = s.order_no AND i.category = s.category)
                  OR turn > min(turn) FILTER (reject_reason IS NULL) OVER (PARTITION BY order_no, category)
                THEN 'duplicate'
                WHEN reject_reason IS NOT NULL THEN 'rejected' ELSE 'inserted' END AS outcome
    FROM reclassified s
)
SELECT category, outcome, count(*) FILTER (NOT is_trial) AS standard_rows, count(*) FILTER (is_trial) AS trial_rows
FROM (SELECT category, outcome, false AS is_trial FROM judged_steps UNION ALL SELECT *, true FROM trial)
GROUP BY 1, 2
