-- uses: work_load_outcomes
SELECT count(*) AS processed, count(DISTINCT order_no) AS distinct_orders,
       (SELECT count(DISTINCT (order_no, coalesce(category, ''))) FROM work_items) AS stored_keys,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome <> 'inserted') AS skipped,
       count(*) FILTER (outcome = 'excluded') AS excluded, count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       ((20000 * inserted + processed) // nullif(2 * processed, 0) * 0.01)::DECIMAL(5, 2) AS inserted_pct
FROM work_load_outcomes
