-- Per stock period: waste cost per shift and shifts completed; NULL costs without waste entries.
WITH e AS (
  SELECT balance_id, stock_period_id, site_id, business_date, item_id, w.shift_order AS shift_order,
         w.waste_qty AS waste_qty, w.waste_qty * coalesce(w.cost_per_unit, 0) AS cost
  FROM (SELECT *, unnest(waste) AS w FROM stock_balance)
),
c AS (
  SELECT stock_period_id,
         coalesce(sum(cost) FILTER (WHERE shift_order = 1), 0) AS shift_1,
         coalesce(sum(cost) FILTER (WHERE shift_order = 2), 0) AS shift_2,
         coalesce(sum(cost) FILTER (WHERE shift_order = 3), 0) AS shift_3,
         coalesce(sum(cost) FILTER (WHERE shift_order = 4), 0) AS shift_4,
         CAST(count(DISTINCT shift_order) FILTER (WHERE waste_qty > 0) AS INTEGER) AS shifts_completed
  FROM e GROUP BY ALL
)
SELECT p.stock_period_id, shift_1, shift_2, shift_3, shift_4, shift_1 + shift_2 + shift_3 + shift_4 AS daily_total,
       coalesce(shifts_completed, 0) AS shifts_completed, 4 AS total_shifts
FROM (SELECT DISTINCT stock_period_id FROM stock_balance) p LEFT JOIN c ON c.stock_period_id = p.stock_period_id
