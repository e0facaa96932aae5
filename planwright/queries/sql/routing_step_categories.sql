-- uses: step_keywords
SELECT rtrim(r.product_code, ' ') AS product_code, rtrim(r.process_code, ' ') AS process_code,
       p.description AS process_desc, CASE WHEN isfinite(p.run_time) THEN p.run_time END AS run_time,
       coalesce((SELECT arg_min(category, place) FROM step_keywords WHERE contains(upper(p.description), keyword)),
                'OTRO') AS category
FROM routings r
LEFT JOIN catalog_entries p ON p.kind = 'PROCESS' AND rtrim(p.code, ' ') = rtrim(r.process_code, ' ')
