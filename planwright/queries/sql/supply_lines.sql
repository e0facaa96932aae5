SELECT rtrim(item_code, ' ') AS code, true AS in_stock, DATE '2025-08-31' AS day,
       greatest(sum(if(isfinite(on_hand_qty), on_hand_qty, 0)), 0) AS qty
FROM stock_lots
GROUP BY 1
UNION ALL
SELECT rtrim(item_code, ' '), false, CASE WHEN due_ts IS NOT NULL THEN greatest(due_ts::DATE, DATE '2025-09-01') END,
       if(isfinite(qty), qty, 0) - if(isfinite(received_qty), received_qty, 0) AS open_qty
FROM purchase_lines
WHERE status = 'A' AND open_qty > 0
