-- Distinct sites at either end of pending or approved transfers, with names where known.
WITH ids AS (
  SELECT site_id FROM stock_movement WHERE movement_type_id = 2 AND is_approved IS NOT NULL
  UNION
  SELECT from_site_id FROM stock_movement WHERE movement_type_id = 2 AND is_approved IS NOT NULL
)
SELECT i.site_id, coalesce(s.display_name, s.name) AS site_name
FROM ids i LEFT JOIN site s ON s.site_id = i.site_id
WHERE i.site_id IS NOT NULL
