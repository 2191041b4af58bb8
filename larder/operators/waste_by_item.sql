-- Per stock period and item: waste quantity and value per shift.
WITH e AS (
  SELECT balance_id, stock_period_id, site_id, business_date, item_id, w.shift_order AS shift_order,
         w.waste_qty AS waste_qty, w.waste_qty * coalesce(w.cost_per_unit, 0) AS cost
  FROM (SELECT *, unnest(waste) AS w FROM stock_balance)
),
p AS (
  SELECT stock_period_id, item_id,
         coalesce(sum(waste_qty) FILTER (WHERE shift_order = 1), 0) AS qty_1,
         coalesce(sum(cost) FILTER (WHERE shift_order = 1), 0) AS value_1,
         coalesce(sum(waste_qty) FILTER (WHERE shift_order = 2), 0) AS qty_2,
         coalesce(sum(cost) FILTER (WHERE shift_order = 2), 0) AS value_2,
         coalesce(sum(waste_qty) FILTER (WHERE shift_order = 3), 0) AS qty_3,
         coalesce(sum(cost) FILTER (WHERE shift_order = 3), 0) AS value_3,
         coalesce(sum(waste_qty) FILTER (WHERE shift_order = 4), 0) AS qty_4,
         coalesce(sum(cost) FILTER (WHERE shift_order = 4), 0) AS value_4
  FROM e GROUP BY ALL
)
SELECT p.stock_period_id, p.item_id, i.wrin, i.item_name, i.unit_name, qty_1, value_1, qty_2, value_2, qty_3, value_3,
       qty_4, value_4, qty_1 + qty_2 + qty_3 + qty_4 AS total_qty, value_1 + value_2 + value_3 + value_4 AS total_value
FROM p LEFT JOIN stock_item i ON i.item_id = p.item_id
