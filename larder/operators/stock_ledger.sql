-- Stock ledger per site and item in units, with a total row per site.
WITH items AS (SELECT item_id, item_name, portions_per_unit FROM stock_item
  WHERE default_physical_id IS NOT NULL AND portions_per_unit IS NOT NULL), per AS (
  SELECT b.site_id, b.item_id, i.item_name, i.portions_per_unit AS ppu,
         arg_min_null(b.open_qty, b.business_date) AS open_qty, arg_min_null(b.start_is_theo, b.business_date) AS start_is_theo,
         arg_max_null(b.close_qty_is_actual, b.business_date) AS counted,
         arg_max_null(b.actual_closed_qty, b.business_date) AS actual, arg_max_null(b.theo_closed_qty, b.business_date) AS theo,
         arg_max_null(b.item_cost_at_close, b.business_date) AS cost,
         sum(b.raw_waste_qty) AS raw_waste, sum(b.delivered_qty) AS deliveries, sum(b.transfer_qty) AS transfers,
         sum(b.theo_consumed_qty) AS consumed
  FROM stock_balance b JOIN items i ON i.item_id = b.item_id GROUP BY b.site_id, b.item_id, i.item_name, i.portions_per_unit
),
d AS (
  SELECT site_id, item_id, item_name, open_qty / ppu AS starting_count, start_is_theo,
         raw_waste / ppu AS raw_waste, deliveries / ppu AS deliveries, transfers / ppu AS transfers,
         consumed / ppu AS units_cpm,
         CASE WHEN counted THEN actual ELSE theo END / ppu AS end_count, counted AS close_qty_is_actual,
         CASE WHEN counted THEN (actual - theo) / ppu END AS var_qty,
         CASE WHEN counted THEN (actual - theo) / ppu * cost END AS var_dollar,
         CASE WHEN counted AND consumed <> 0 THEN 100.0 * CAST(actual - theo AS DOUBLE) / CAST(consumed AS DOUBLE) END AS var_percent,
         cost AS item_cost_at_close,
         CASE WHEN counted THEN actual - theo END AS vp, consumed AS cp
  FROM per
)
SELECT site_id, item_id, item_name, starting_count, start_is_theo, raw_waste, deliveries, transfers, units_cpm,
       end_count, close_qty_is_actual, var_qty, var_dollar, var_percent, item_cost_at_close FROM d
UNION ALL
SELECT site_id, NULL, 'Total', NULL, NULL, sum(raw_waste), sum(deliveries), sum(transfers), sum(units_cpm), NULL, NULL,
       NULL, sum(var_dollar),
       CASE WHEN sum(cp) <> 0 THEN 100.0 * CAST(sum(vp) AS DOUBLE) / CAST(sum(cp) AS DOUBLE) END, NULL
FROM d GROUP BY site_id
