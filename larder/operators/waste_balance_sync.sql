-- Shift waste summed into portions beside each balance row's stored waste quantity.
WITH s AS (
  SELECT b.balance_id, b.raw_waste_qty AS stored_waste_qty,
         CASE WHEN len(b.waste) = 0 THEN 0
              ELSE (SELECT sum(coalesce(w.waste_qty, 0)) FROM (SELECT unnest(b.waste) AS w)) * i.portions_per_unit
         END AS synced_waste_qty
  FROM stock_balance b LEFT JOIN stock_item i ON i.item_id = b.item_id
)
SELECT balance_id, stored_waste_qty, synced_waste_qty,
       synced_waste_qty IS NOT NULL AND synced_waste_qty <> coalesce(stored_waste_qty, 0) AS differs
FROM s
