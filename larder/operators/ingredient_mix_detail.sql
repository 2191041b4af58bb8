-- Ingredient mix in dollars: product mix quantities times flattened recipes, priced as of each day.
WITH elems AS (
  SELECT product_id, concept_id, unnest(recipe, recursive := true) FROM menu_item
), live AS (
  SELECT * FROM elems WHERE NOT coalesce(is_deleted, false)
), direct AS (
  SELECT product_id, raw_item_id, qty FROM live WHERE raw_item_id IS NOT NULL
), combo AS (
  SELECT l.product_id, d.raw_item_id, l.qty * d.qty AS qty
  FROM live l
  JOIN menu_item c ON c.concept_id = l.concept_id AND trim(c.product_code) = l.sub_product_code
  JOIN direct d ON d.product_id = c.product_id
  WHERE l.sub_product_code IS NOT NULL
), recipes AS (
  SELECT product_id, raw_item_id, sum(qty) AS items_per_product
  FROM (SELECT * FROM direct UNION ALL SELECT * FROM combo) GROUP BY ALL
),
usage AS (
  SELECT p.site_id, p.calendar_date, r.raw_item_id AS item_id,
         sum(p.sales_qty * r.items_per_product) AS sold, sum(p.promo_qty * r.items_per_product) AS promo,
         sum(p.discount_qty * r.items_per_product) AS discount, sum(p.crew_qty * r.items_per_product) AS emp_meals,
         sum(p.manager_qty * r.items_per_product) AS mgr_meals, sum(p.waste_qty * r.items_per_product) AS waste
  FROM product_mix p JOIN recipes r ON r.product_id = p.product_id GROUP BY ALL
), prices AS (
  SELECT item_id, unnest(prices, recursive := true) FROM stock_item
), priced AS (
  SELECT u.*, coalesce((SELECT arg_max(pr.value, pr.effective) FROM prices pr
                        WHERE pr.item_id = u.item_id AND pr.effective <= u.calendar_date), 0) AS price
  FROM usage u
), per AS (
  SELECT s.wrin, s.item_name AS description, sum(sold * price) AS sold, sum(promo * price) AS promo,
         sum(discount * price) AS discount, sum(emp_meals * price) AS emp_meals,
         sum(mgr_meals * price) AS mgr_meals, sum(waste * price) AS waste
  FROM priced u JOIN stock_item s ON s.item_id = u.item_id GROUP BY s.item_id, s.wrin, s.item_name
), t AS (
  SELECT *, coalesce(sold, 0) + coalesce(promo, 0) + coalesce(discount, 0) + coalesce(emp_meals, 0)
            + coalesce(mgr_meals, 0) + coalesce(waste, 0) AS total FROM per
)
SELECT wrin, description, sold, promo, discount, emp_meals, mgr_meals, waste, total FROM t
UNION ALL
SELECT 'Total', NULL, sum(sold), sum(promo), sum(discount), sum(emp_meals), sum(mgr_meals), sum(waste), sum(total)
FROM t HAVING count(*) > 0
