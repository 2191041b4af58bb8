-- Products using each ingredient, with units sold and ingredient quantity used, plus a total per ingredient.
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
sold AS (SELECT product_id, sum(sales_qty) AS product_qty_used FROM product_mix GROUP BY product_id),
d AS (
  SELECT r.raw_item_id, r.product_id, 'Detail' AS row_type, m.product_code, m.name, r.items_per_product,
         s.product_qty_used, s.product_qty_used * r.items_per_product AS qty_used
  FROM recipes r LEFT JOIN menu_item m ON m.product_id = r.product_id LEFT JOIN sold s ON s.product_id = r.product_id
), u AS (
  SELECT * FROM d
  UNION ALL
  SELECT raw_item_id, NULL, 'Total', NULL, NULL, NULL, NULL, sum(qty_used) FROM d GROUP BY raw_item_id
)
SELECT u.raw_item_id, si.wrin, u.product_id, u.row_type, u.product_code, u.name, u.items_per_product,
       u.product_qty_used, u.qty_used
FROM u LEFT JOIN stock_item si ON si.item_id = u.raw_item_id
