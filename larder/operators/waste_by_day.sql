-- Zero-filled waste cost per shift for every site and stock date, with shifts completed.
WITH e AS (
  SELECT balance_id, stock_period_id, site_id, business_date, item_id, w.shift_order AS shift_order,
         w.waste_qty AS waste_qty, w.waste_qty * coalesce(w.cost_per_unit, 0) AS cost
  FROM (SELECT *, unnest(waste) AS w FROM stock_balance)
),
b AS (SELECT min(business_date) AS lo, max(business_date) AS hi FROM stock_balance),
grid AS (
  SELECT s.site_id, CAST(d.business_date AS DATE) AS business_date
  FROM (SELECT DISTINCT site_id FROM stock_balance) s,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS business_date FROM b) d
), c AS (
  SELECT site_id, business_date, max(stock_period_id) AS stock_period_id,
         coalesce(sum(cost) FILTER (WHERE shift_order = 1), 0) AS shift_1,
         coalesce(sum(cost) FILTER (WHERE shift_order = 2), 0) AS shift_2,
         coalesce(sum(cost) FILTER (WHERE shift_order = 3), 0) AS shift_3,
         coalesce(sum(cost) FILTER (WHERE shift_order = 4), 0) AS shift_4,
         CAST(count(DISTINCT shift_order) FILTER (WHERE waste_qty > 0) AS INTEGER) AS shifts_completed
  FROM e GROUP BY ALL
)
SELECT g.site_id, s.name AS site_name, g.business_date, c.stock_period_id,
       coalesce(shift_1, 0) AS shift_1, coalesce(shift_2, 0) AS shift_2, coalesce(shift_3, 0) AS shift_3,
       coalesce(shift_4, 0) AS shift_4,
       coalesce(shift_1 + shift_2 + shift_3 + shift_4, 0) AS daily_total,
       coalesce(shifts_completed, 0) AS shifts_completed, 4 AS total_shifts
FROM grid g LEFT JOIN c ON c.site_id = g.site_id AND c.business_date = g.business_date
LEFT JOIN site s ON s.site_id = g.site_id
