-- Lines of known items re-quantified from pack counts and priced at the price effective on the movement date.
WITH l AS (
  SELECT m.movement_id, m.movement_date, x.line_id, x.qty_cases, x.qty_inners, x.qty_loose,
         i.units_in_carton, i.units_in_inner, i.prices
  FROM stock_movement m, unnest(m.lines) u(x)
  JOIN stock_item i ON i.default_physical_id = x.physical_item_id
),
q AS (
  SELECT *,
         CAST(coalesce(qty_cases, 0) AS BIGINT) * coalesce(units_in_carton, 0) * coalesce(units_in_inner, 0)
           + CAST(coalesce(qty_inners, 0) AS BIGINT) * coalesce(units_in_inner, 0) + coalesce(qty_loose, 0) AS qty,
         (SELECT max_by(p.value, struct_pack(e := p.effective, v := p.value))
            FROM unnest(prices) u2(p) WHERE p.effective <= movement_date) AS price
  FROM l
)
SELECT line_id, movement_id, CAST(qty AS BIGINT) AS qty_total, CAST(price AS DECIMAL(18,5)) AS unit_price,
       CAST(round(qty * price, 4) AS DECIMAL(38,4)) AS net_amount
FROM q
