-- Movement lines flattened as sent, flagged when the physical item is a known stock item.
WITH l AS (SELECT movement_id, movement_type_id, movement_date, unnest(lines, recursive := true) FROM stock_movement)
SELECT movement_id, movement_type_id, movement_date, line_id, physical_item_id, description, qty_cases, qty_inners,
       qty_loose, qty_total, unit_price, net_amount,
       physical_item_id IN (SELECT default_physical_id FROM stock_item WHERE default_physical_id IS NOT NULL) AS known_item
FROM l
