-- uses: clean_bom, catalog_items
WITH pairs AS (
    SELECT u.*, i.code AS candidate_code, upper(unknown_code) AS a, upper(i.code) AS b
    FROM (
        SELECT material_code AS unknown_code, count(*) AS bom_rows
        FROM clean_bom ANTI JOIN catalog_items ON code = material_code
        GROUP BY 1
    ) u
    -- This distance counts bytes, and a character has up to four.
    JOIN (SELECT DISTINCT code FROM catalog_items) i ON levenshtein(upper(unknown_code), upper(i.code)) <= 4
)
SELECT unknown_code, candidate_code, (a <> b)::INT AS edit_distance, bom_rows,
       count(*) OVER (PARTITION BY unknown_code) AS candidate_count
FROM pairs
WHERE list_bool_or([
    left(a, n) = left(b, n) AND list_has_any([substr(a, n + 1), substr(a, n + 2)], [substr(b, n + 1), substr(b, n + 2)])
    FOR n IN range(least(length(a), length(b)) + 1)])
