-- Transfers with either end at a known site, with both names (display name unless blank).
SELECT m.movement_id, m.site_id,
       CASE WHEN s.display_name IS NOT NULL AND trim(s.display_name) <> '' THEN s.display_name ELSE s.name END AS site_name,
       m.from_site_id,
       CASE WHEN f.display_name IS NOT NULL AND trim(f.display_name) <> '' THEN f.display_name ELSE f.name END AS from_site_name
FROM stock_movement m LEFT JOIN site s ON s.site_id = m.site_id LEFT JOIN site f ON f.site_id = m.from_site_id
WHERE m.movement_type_id = 2
  AND (m.site_id IN (SELECT site_id FROM site) OR m.from_site_id IN (SELECT site_id FROM site))
