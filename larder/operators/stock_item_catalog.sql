-- The stock item dimension with type names and count frequency labels.
SELECT item_id, item_name,
       CASE item_type WHEN 'F' THEN 'Food' WHEN 'P' THEN 'Paper' WHEN 'S' THEN 'Supplies' WHEN 'H' THEN 'Happy Meal'
                      WHEN 'N' THEN 'No Recipe' ELSE item_type END AS item_type,
       wrin, unit_name,
       CASE count_frequency_id WHEN 1 THEN 'Daily' WHEN 2 THEN 'Never' WHEN 3 THEN 'Weekly' WHEN 4 THEN 'Monthly'
                               ELSE '—' END AS count_frequency
FROM stock_item
