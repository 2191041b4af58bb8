-- Daily stock ledger rows per site and item with a total row per site and item.
WITH items AS (SELECT item_id, item_name, portions_per_unit FROM stock_item
  WHERE default_physical_id IS NOT NULL AND portions_per_unit IS NOT NULL),
day AS (
  SELECT b.site_id, b.item_id, 'Day' AS row_type, b.business_date AS report_date,
         b.open_qty / i.portions_per_unit AS opening, b.raw_waste_qty / i.portions_per_unit AS raw_waste,
         b.delivered_qty / i.portions_per_unit AS deliveries, b.transfer_qty / i.portions_per_unit AS transfers,
         b.theo_consumed_qty / i.portions_per_unit AS consumed,
         CASE WHEN b.close_qty_is_actual THEN b.actual_closed_qty ELSE b.theo_closed_qty END / i.portions_per_unit AS closing,
         CASE WHEN b.close_qty_is_actual THEN (b.actual_closed_qty - b.theo_closed_qty) / i.portions_per_unit END AS var_qty,
         CASE WHEN b.close_qty_is_actual THEN (b.actual_closed_qty - b.theo_closed_qty) / i.portions_per_unit * b.item_cost_at_close END AS var_dollar,
         CASE WHEN b.close_qty_is_actual AND b.theo_consumed_qty <> 0
              THEN 100.0 * CAST(b.actual_closed_qty - b.theo_closed_qty AS DOUBLE) / CAST(b.theo_consumed_qty AS DOUBLE) END AS var_percent,
         CASE WHEN b.close_qty_is_actual THEN b.actual_closed_qty - b.theo_closed_qty END AS vp,
         CASE WHEN b.close_qty_is_actual THEN b.theo_consumed_qty END AS cp
  FROM stock_balance b JOIN items i ON i.item_id = b.item_id
)
SELECT site_id, item_id, row_type, report_date, opening, raw_waste, deliveries, transfers, consumed, closing,
       var_qty, var_dollar, var_percent FROM day
UNION ALL
SELECT site_id, item_id, 'Total', NULL, arg_min_null(opening, report_date), sum(raw_waste), sum(deliveries), sum(transfers),
       sum(consumed), arg_max_null(closing, report_date), arg_max_null(var_qty, report_date), arg_max_null(var_dollar, report_date),
       CASE WHEN sum(cp) <> 0 THEN 100.0 * CAST(sum(vp) AS DOUBLE) / CAST(sum(cp) AS DOUBLE) END
FROM day GROUP BY site_id, item_id
