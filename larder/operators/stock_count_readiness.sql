-- Per site and date: items counted, uncounted and ready for variance, with closing stock and cost ranges.
SELECT site_id, business_date, count(*) AS items, count(*) FILTER (WHERE close_qty_is_actual) AS counted,
       count(*) FILTER (WHERE NOT close_qty_is_actual) AS uncounted,
       count(*) FILTER (WHERE close_qty_is_actual AND actual_closed_qty IS NOT NULL) AS ready,
       min(theo_closed_qty) AS min_theo_close, max(theo_closed_qty) AS max_theo_close,
       min(item_cost_at_close) AS min_cost, max(item_cost_at_close) AS max_cost
FROM stock_balance GROUP BY site_id, business_date
