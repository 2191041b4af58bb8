-- Zero waste entries, with unit cost as of the period's date, for stock periods that have none.
WITH periods AS (
  SELECT stock_period_id, max(site_id) AS site_id, max(business_date) AS business_date
  FROM stock_balance GROUP BY stock_period_id HAVING max(len(waste)) = 0
), pr AS (SELECT item_id, unnest(prices) AS p FROM stock_item),
cand AS (
  SELECT p.stock_period_id, p.business_date, i.item_id, i.units_in_carton
  FROM periods p JOIN site s ON s.site_id = p.site_id
  JOIN stock_item i ON i.concept_id = s.concept_id AND i.is_active AND i.is_wasteable
), lp AS (
  SELECT c.stock_period_id, c.item_id, arg_max(pr.p.value, pr.p.effective) AS price
  FROM cand c JOIN pr ON pr.item_id = c.item_id AND pr.p.effective <= c.business_date GROUP BY ALL
)
SELECT i.stock_period_id, i.item_id, sh.shift_order, CAST(0 AS DECIMAL(18,4)) AS waste_qty,
       CAST(round(CASE WHEN lp.price IS NOT NULL AND coalesce(i.units_in_carton, 0) <> 0
                      THEN lp.price / i.units_in_carton ELSE 0 END, 5) AS DECIMAL(38,5)) AS cost_per_unit
FROM cand i LEFT JOIN lp ON lp.stock_period_id = i.stock_period_id AND lp.item_id = i.item_id
CROSS JOIN (VALUES (1), (2), (3), (4)) sh(shift_order)
