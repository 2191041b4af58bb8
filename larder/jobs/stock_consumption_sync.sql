-- Stored balances set against a roll-forward from recomputed consumption, over each site's stock days.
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
), stored AS (
  SELECT * FROM stock_balance QUALIFY row_number() OVER (PARTITION BY site_id, business_date, item_id ORDER BY balance_id) = 1
), used AS (
  SELECT site_id, calendar_date AS business_date, item_id, CAST(portions AS DECIMAL(28,6)) AS portions
  FROM consumption WHERE portions IS NOT NULL AND (site_id, calendar_date) IN (SELECT (site_id, business_date) FROM stock_balance)
), days AS (
  SELECT site_id, business_date, item_id, balance_id IS NULL AS created, coalesce(portions, 0) AS consumed,
         coalesce(delivered_qty + transfer_qty - raw_waste_qty, 0) AS moved,
         CASE WHEN close_qty_is_actual THEN actual_closed_qty END AS counted,
         open_qty, theo_consumed_qty, theo_closed_qty, start_is_theo AS stored_start, item_cost_at_close,
         row_number() OVER (PARTITION BY site_id, item_id ORDER BY business_date) AS n
  FROM stored FULL JOIN used USING (site_id, business_date, item_id)
), rolled AS (
  SELECT *, CAST(0 AS DECIMAL(28,6)) AS opening, CAST(moved - consumed AS DECIMAL(28,6)) AS theo_close, true AS start_is_theo
  FROM days WHERE n = 1
  UNION ALL
  SELECT d.*, CAST(coalesce(r.counted, r.theo_close) AS DECIMAL(28,6)),
         CAST(coalesce(r.counted, r.theo_close) + d.moved - d.consumed AS DECIMAL(28,6)), r.counted IS NULL
  FROM rolled r JOIN days d ON d.site_id = r.site_id AND d.item_id = r.item_id AND d.n = r.n + 1
), prices AS (
  SELECT item_id, units_in_carton, unnest(prices, recursive := true) FROM stock_item WHERE coalesce(units_in_carton, 0) <> 0
), priced AS (
  SELECT r.*, CAST(coalesce((SELECT arg_max(round(CAST(value AS DOUBLE) / units_in_carton + 1e-12, 4), effective) FROM prices p
                             WHERE p.item_id = r.item_id AND effective <= r.business_date), 0) AS DECIMAL(18,4)) AS item_cost
  FROM rolled r
)
SELECT site_id, business_date, item_id, opening, consumed, theo_close, start_is_theo, item_cost,
       CASE WHEN created THEN 'created'
            WHEN opening = open_qty AND consumed = theo_consumed_qty AND theo_close = theo_closed_qty
                 AND start_is_theo = stored_start AND item_cost IS NOT DISTINCT FROM item_cost_at_close THEN 'same'
            ELSE 'changed' END AS status
FROM priced
