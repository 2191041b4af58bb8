-- Active wasteable items per site and shift with unit cost from the latest price effective on 2025-12-31.
WITH pr AS (
  SELECT item_id, unnest(prices, recursive := true) FROM stock_item
), lp AS (
  SELECT item_id, arg_max(value, effective) AS price FROM pr WHERE effective <= DATE '2025-12-31' GROUP BY item_id
), items AS (
  SELECT i.item_id, i.concept_id,
         round(CASE WHEN lp.price IS NOT NULL AND coalesce(i.units_in_carton, 0) <> 0
                    THEN lp.price / i.units_in_carton ELSE 0 END, 5) AS cost
  FROM stock_item i LEFT JOIN lp ON lp.item_id = i.item_id
  WHERE i.is_active AND i.is_wasteable
)
SELECT s.site_id, items.item_id, sh.shift_order, CAST(items.cost AS DECIMAL(38,5)) AS cost_per_unit
FROM site s JOIN items ON items.concept_id = s.concept_id
CROSS JOIN (VALUES (1), (2), (3), (4)) sh(shift_order)
