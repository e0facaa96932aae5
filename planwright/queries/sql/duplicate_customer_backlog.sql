-- uses: open_order_backlog
-- DuckDB has no compatibility decomposition. Stripping accents gives the same keys for ordinary Latin names.
SELECT name_key, min(customer_code) AS master_code, count(DISTINCT customer_code) AS account_count,
       count(line_seq) AS line_count, coalesce(sum(pending_qty), 0) AS pending_qty
FROM (
    SELECT DISTINCT rtrim(customer_code, ' ') AS customer_code,
           regexp_replace(lower(strip_accents(customer_name)), '[^a-z0-9]', '', 'g') AS name_key
    FROM customers
) LEFT JOIN open_order_backlog USING (customer_code)
WHERE name_key <> ''
GROUP BY 1
HAVING account_count > 1
