-- uses: clean_order_lines
SELECT line_seq, order_no, product_code, unit_price, median(unit_price) OVER product AS median_price,
       count(*) OVER product AS priced_lines,
       CASE WHEN unit_price > 5 * median_price THEN 'high'
            WHEN unit_price * 5 < median_price THEN 'low' END AS direction
FROM clean_order_lines
WHERE product_code IS NOT NULL AND unit_price > 0
WINDOW product AS (PARTITION BY product_code)
QUALIFY priced_lines >= 5 AND direction IS NOT NULL
