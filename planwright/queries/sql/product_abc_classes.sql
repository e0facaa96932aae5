-- uses: billed_quantities
SELECT product_code, billed_qty, product_rank, so_far / everything AS cumulative_share,
       CASE WHEN (so_far - billed_qty) / everything < 0.8 THEN 'A'
            WHEN (so_far - billed_qty) / everything < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS product_rank, sum(billed_qty) OVER ranking AS so_far,
           sum(billed_qty) OVER () AS everything
    FROM (SELECT product_code, sum(billed_qty) AS billed_qty FROM billed_quantities GROUP BY 1)
    WHERE billed_qty > 0
    WINDOW ranking AS (ORDER BY billed_qty DESC, product_code)
)
