-- Day-by-day stock roll-forward per site and item, written as a recursive loop over each item's days.
WITH RECURSIVE b AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, item_id ORDER BY business_date, balance_id) AS rn,
         coalesce(delivered_qty, 0) + coalesce(transfer_qty, 0) - coalesce(raw_waste_qty, 0)
           - coalesce(theo_consumed_qty, 0) AS net
  FROM stock_balance
), r AS (
  SELECT balance_id, site_id, item_id, business_date, rn, CAST(0 AS DECIMAL(38,4)) AS opening,
         CAST(net AS DECIMAL(38,4)) AS theo_close, true AS start_is_theo, close_qty_is_actual AS counted,
         actual_closed_qty AS actual
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.balance_id, b.site_id, b.item_id, b.business_date, b.rn,
         CAST(CASE WHEN r.counted THEN r.actual ELSE r.theo_close END AS DECIMAL(38,4)),
         CAST(CASE WHEN r.counted THEN r.actual ELSE r.theo_close END + b.net AS DECIMAL(38,4)),
         NOT r.counted, b.close_qty_is_actual, b.actual_closed_qty
  FROM r JOIN b ON b.site_id = r.site_id AND b.item_id = r.item_id AND b.rn = r.rn + 1
)
SELECT balance_id, site_id, item_id, business_date, opening, theo_close, start_is_theo FROM r
