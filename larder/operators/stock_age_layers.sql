-- Stock on hand traced back to the newest deliveries, with a dateless rest.
WITH stock AS (
  SELECT site_id, item_id, business_date AS counted_on,
         CASE WHEN close_qty_is_actual AND actual_closed_qty IS NOT NULL THEN actual_closed_qty ELSE theo_closed_qty END AS on_hand
  FROM stock_balance QUALIFY row_number() OVER (PARTITION BY site_id, item_id ORDER BY business_date DESC, balance_id DESC) = 1
), lines AS (
  SELECT site_id, movement_date, unnest(lines) AS l FROM stock_movement WHERE movement_type_id = 3
), received AS (
  SELECT l.site_id, i.item_id, movement_date AS received_on, sum(coalesce(l.l.qty_total, 0) * coalesce(portions_per_unit, 0)) AS received,
         sum(coalesce(l.l.qty_total, 0) * coalesce(l.l.unit_price, 0)) AS paid
  FROM lines l JOIN stock_item i ON i.default_physical_id = l.l.physical_item_id
  GROUP BY ALL HAVING received > 0
), layers AS (
  SELECT r.*, counted_on, on_hand,
         sum(received) OVER (PARTITION BY r.site_id, r.item_id ORDER BY received_on DESC) AS reached
  FROM received r JOIN stock s ON s.site_id = r.site_id AND s.item_id = r.item_id AND received_on <= counted_on
  WHERE on_hand > 0
)
SELECT site_id, item_id, received_on, least(received, on_hand - (reached - received)) AS qty,
       CAST(paid AS DOUBLE) * least(received, on_hand - (reached - received)) / received AS value,
       CAST(counted_on - received_on AS INTEGER) AS age_days
FROM layers WHERE on_hand > reached - received
UNION ALL
SELECT site_id, item_id, NULL, on_hand - coalesce((SELECT max(reached) FROM layers l WHERE l.site_id = s.site_id AND l.item_id = s.item_id), 0), NULL, NULL
FROM stock s
WHERE on_hand > coalesce((SELECT max(reached) FROM layers l WHERE l.site_id = s.site_id AND l.item_id = s.item_id), 0)
