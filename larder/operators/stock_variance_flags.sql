-- Each balance row classed as suspect, no variance, real variance or theoretical only.
SELECT b.balance_id, i.item_type,
       CASE WHEN b.close_qty_is_actual THEN b.actual_closed_qty - b.theo_closed_qty END AS var_qty,
       CASE WHEN b.close_qty_is_actual AND b.actual_closed_qty = 0 AND b.theo_closed_qty = 0 THEN 'SUSPECT'
            WHEN b.close_qty_is_actual AND b.actual_closed_qty = b.theo_closed_qty THEN 'NO_VARIANCE'
            WHEN b.close_qty_is_actual THEN 'VARIANCE' ELSE 'THEO' END AS flag
FROM stock_balance b LEFT JOIN stock_item i ON i.item_id = b.item_id
