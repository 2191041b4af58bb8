-- Every product's raw ingredients, direct plus one combo level, quantities multiplied.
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
)
SELECT product_id, raw_item_id, items_per_product FROM recipes
