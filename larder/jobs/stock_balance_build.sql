-- Daily stock balances from movements, consumption, waste and counts, each day opening at the last count or close.
WITH RECURSIVE elems AS (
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
), consumption AS (
  SELECT p.site_id, p.calendar_date, r.raw_item_id AS item_id,
         sum((p.sales_qty + p.crew_qty + p.discount_qty + p.manager_qty + p.waste_qty - p.refund_qty)
             * r.items_per_product * si.portions_per_unit) AS portions
  FROM product_mix p JOIN recipes r ON r.product_id = p.product_id
  LEFT JOIN stock_item si ON si.item_id = r.raw_item_id
  GROUP BY ALL
), items AS (
  SELECT item_id, default_physical_id, portions_per_unit AS ppu FROM stock_item WHERE portions_per_unit IS NOT NULL
), moves AS (
  SELECT *, unnest(lines) AS l FROM stock_movement WHERE movement_type_id = 3 OR (movement_type_id = 2 AND is_approved)
), flows AS (
  SELECT m.site_id, movement_date AS business_date, item_id,
         CASE WHEN movement_type_id = 3 THEN coalesce(l.qty_total, 0) * ppu ELSE 0 END AS delivered,
         CASE WHEN movement_type_id = 2 THEN coalesce(l.qty_total, 0) * ppu ELSE 0 END AS transferred,
         CAST(0 AS DOUBLE) AS wasted, CAST(0 AS DOUBLE) AS consumed, CAST(NULL AS DECIMAL(18,4)) AS counted
  FROM moves m JOIN items i ON i.default_physical_id = m.l.physical_item_id
  UNION ALL
  SELECT from_site_id, movement_date, item_id, 0, -coalesce(l.qty_total, 0) * ppu, 0, 0, NULL
  FROM moves m JOIN items i ON i.default_physical_id = m.l.physical_item_id WHERE movement_type_id = 2
  UNION ALL
  SELECT site_id, calendar_date, item_id, 0, 0, 0, CAST(portions AS DOUBLE), NULL FROM consumption WHERE portions IS NOT NULL
  UNION ALL
  SELECT site_id, business_date, item_id, 0, 0, CAST(coalesce(list_sum(list_transform(waste, lambda w: coalesce(w.waste_qty, 0))), 0) AS DOUBLE) * ppu, 0,
         CASE WHEN close_qty_is_actual THEN actual_closed_qty END
  FROM stock_balance JOIN items USING (item_id)
  WHERE len(waste) > 0 OR (close_qty_is_actual AND actual_closed_qty IS NOT NULL)
), days AS (
  SELECT site_id, business_date, item_id, sum(delivered) AS delivered, sum(transferred) AS transferred, sum(wasted) AS wasted,
         sum(consumed) AS consumed, max(counted) AS counted,
         row_number() OVER (PARTITION BY site_id, item_id ORDER BY business_date) AS n
  FROM flows WHERE site_id IN (SELECT site_id FROM site) GROUP BY site_id, business_date, item_id
), rolled AS (
  SELECT *, CAST(0 AS DOUBLE) AS opening, CAST(delivered + transferred - wasted - consumed AS DOUBLE) AS theo_close,
         true AS start_is_theo FROM days WHERE n = 1
  UNION ALL
  SELECT d.*, coalesce(r.counted, r.theo_close),
         coalesce(r.counted, r.theo_close) + d.delivered + d.transferred - d.wasted - d.consumed, r.counted IS NULL
  FROM rolled r JOIN days d ON d.site_id = r.site_id AND d.item_id = r.item_id AND d.n = r.n + 1
)
SELECT site_id, business_date, item_id, opening, delivered, transferred, wasted, consumed, theo_close, counted, start_is_theo
FROM rolled
