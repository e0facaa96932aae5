-- uses: catalog_items
WITH RECURSIVE corrections AS (
    SELECT code AS old_code, min(corrected_code) AS next_code FROM catalog_items GROUP BY 1 HAVING next_code IS NOT NULL
), reached AS (
    SELECT old_code, next_code AS code FROM corrections
    UNION
    SELECT r.old_code, c.next_code FROM reached r JOIN corrections c ON c.old_code = r.code
), ends AS (
    SELECT r.old_code, min(code) FILTER (c.old_code IS NULL) AS final_code, count(*)::INT AS codes
    FROM reached r LEFT JOIN corrections c ON c.old_code = r.code
    GROUP BY 1
)
SELECT old_code, next_code, final_code, CASE WHEN final_code IS NOT NULL THEN codes END AS hops,
       final_code IS NULL AS endless
FROM corrections JOIN ends USING (old_code)
