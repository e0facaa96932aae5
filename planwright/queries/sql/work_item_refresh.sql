-- uses: work_row_validation
WITH matches AS (
    FROM work_row_validation
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_no, category, product_code ORDER BY line_seq) = 1
), judged AS (
    SELECT i AS old, m AS new,
           CASE WHEN s.state = 'LISTO' THEN 'done' WHEN m.line_seq IS NULL THEN 'unmatched'
                WHEN i.due_date = m.due_date AND i.ordered_qty = m.ordered_qty AND i.billed_qty = m.billed_qty
                 AND i.pending_qty = m.pending_qty THEN 'unchanged' ELSE 'updated' END AS action
    FROM work_items i
    LEFT JOIN work_status s ON s.id = i.id
    LEFT JOIN matches m ON m.order_no = i.order_no AND m.category = i.category
                       AND m.product_code = coalesce(rtrim(i.product_code, ' '), '')
)
SELECT old.id, old.order_no, old.category,
       if(action = 'updated', new.due_date, old.due_date) AS due_date,
       if(action = 'updated', new.ordered_qty, old.ordered_qty) AS ordered_qty,
       if(action = 'updated', new.billed_qty, old.billed_qty) AS billed_qty,
       if(action = 'updated', new.pending_qty, old.pending_qty) AS pending_qty, action
FROM judged
