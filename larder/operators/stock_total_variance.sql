-- Per site total stock variance over items counted on their last day.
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
)
SELECT site_id,
       sum(CASE WHEN counted THEN (actual - theo) * cost END) AS total_var_dollar,
       sum(CASE WHEN counted THEN (actual - theo) / ppu * cost END) AS total_var_dollar_units,
       CASE WHEN sum(CASE WHEN counted THEN consumed END) <> 0
            THEN 100.0 * CAST(sum(CASE WHEN counted THEN actual - theo END) AS DOUBLE)
                 / CAST(sum(CASE WHEN counted THEN consumed END) AS DOUBLE) END AS total_var_percent
FROM per GROUP BY site_id
