-- Transferred lines with the latest delivery price of the item.
WITH lines AS (
  SELECT movement_id, movement_type_id, movement_date, unnest(lines, recursive := true) FROM (
    SELECT movement_id, movement_type_id, movement_date, lines FROM stock_movement)
), paid AS (
  SELECT physical_item_id, movement_date AS paid_on, arg_max(unit_price, line_id) AS paid_price
  FROM lines WHERE movement_type_id = 3 AND unit_price IS NOT NULL GROUP BY ALL
)
SELECT t.line_id, t.movement_id, t.physical_item_id, t.movement_date, t.unit_price, p.paid_on, p.paid_price,
       t.unit_price - p.paid_price AS difference
FROM (SELECT * FROM lines WHERE movement_type_id = 2) t
ASOF LEFT JOIN paid p ON p.physical_item_id = t.physical_item_id AND t.movement_date >= p.paid_on
