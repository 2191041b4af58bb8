-- Each transfer as IN for the receiver and OUT for the sender, with the site's transfer counts.
WITH r AS (
  SELECT site_id, movement_id, 'IN' AS direction, is_approved FROM stock_movement WHERE movement_type_id = 2
  UNION ALL
  SELECT from_site_id, movement_id, 'OUT', is_approved FROM stock_movement WHERE movement_type_id = 2
),
s AS (
  SELECT *, CASE WHEN is_approved IS NULL THEN 'Unknown' WHEN is_approved THEN 'Approved' ELSE 'Pending' END AS status FROM r
)
SELECT site_id, movement_id, direction, status,
       count(*) OVER w AS total,
       count(*) FILTER (WHERE status = 'Pending') OVER w AS pending,
       count(*) FILTER (WHERE status = 'Approved') OVER w AS approved,
       count(*) FILTER (WHERE direction = 'OUT') OVER w AS outgoing,
       count(*) FILTER (WHERE direction = 'IN') OVER w AS incoming
FROM s WINDOW w AS (PARTITION BY site_id)
