-- uses: step_keywords
WITH lines AS (
    SELECT rtrim(process_code, ' ') AS process_code, count(*) AS item_count,
           min(produced_qty) < max(produced_qty) AS varied,
           regr_intercept(total_time, produced_qty) AS setup, regr_slope(total_time * 60, produced_qty) AS per_unit,
           avg(total_time) AS setup_alone,
           sum(total_time::DOUBLE * 60 * produced_qty) / sum(produced_qty::DOUBLE ** 2) AS per_unit_alone
    FROM work_items JOIN work_status USING (id)
    WHERE state = 'LISTO' AND total_time > 0 AND produced_qty > 0
    GROUP BY 1
)
SELECT rtrim(code, ' ') AS process_code,
       coalesce((SELECT arg_min(category, place) FROM step_keywords WHERE contains(upper(description), keyword)),
                'OTRO') AS category,
       CASE WHEN isfinite(run_time) THEN run_time END AS standard_seconds, coalesce(item_count, 0) AS item_count,
       CASE WHEN varied THEN if(per_unit < 0, setup_alone, greatest(setup, 0)) END AS setup_minutes,
       CASE WHEN varied THEN if(setup < 0, per_unit_alone, greatest(per_unit, 0)) END AS measured_seconds
FROM catalog_entries LEFT JOIN lines ON rtrim(code, ' ') = lines.process_code
WHERE kind = 'PROCESS'
