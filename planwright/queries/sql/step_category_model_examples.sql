-- uses: step_keywords
SELECT code, coalesce(arg_min(category, place), 'OTRO') AS rule_category,
       CASE WHEN rule_category = 'OTRO' THEN 'score' WHEN regexp_matches(code, '[0-9] *$') THEN 'test'
            ELSE 'train' END AS data_role
FROM catalog_entries LEFT JOIN step_keywords ON contains(upper(description), keyword)
WHERE kind = 'PROCESS' AND description IS NOT NULL
GROUP BY code
