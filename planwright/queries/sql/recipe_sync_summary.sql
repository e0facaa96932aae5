-- uses: recipe_sync
WITH first_run AS (
    SELECT 1 AS run_no, (SELECT count(*) FROM recipe_extract) AS extracted,
           (SELECT count(reject_reason) FROM recipe_extract) AS rejected,
           (SELECT count(*) - count(DISTINCT (product_code, material_code)) FROM accepted_entries) AS superseded,
           count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action = 'update') AS updated,
           count(*) FILTER (action = 'unchanged') AS unchanged, count(*) FILTER (action = 'retained') AS retained,
           (SELECT coalesce(sum(removed_rows), 0)::BIGINT FROM recipe_dedupe) AS duplicates_removed
    FROM recipe_sync
)
SELECT * FROM first_run
UNION ALL
SELECT 2, extracted, rejected, superseded, 0, 0, inserted + updated + unchanged, retained, 0 FROM first_run
