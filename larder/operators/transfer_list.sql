-- Pending and approved transfers with both site names, line count and amounts by status.
WITH t AS (
  SELECT m.*, CASE WHEN upper(trim(r.country_code)) IN ('NZ', 'FJ') THEN 0.15 ELSE 0.10 END AS rate,
         (SELECT coalesce(sum(coalesce(x.net_amount, 0)), 0) FROM unnest(m.lines) u(x)) AS line_net
  FROM stock_movement m LEFT JOIN site r ON r.site_id = m.site_id
  WHERE m.movement_type_id = 2 AND m.is_approved IS NOT NULL
)
SELECT t.movement_id, printf('%d-%06d', t.from_site_id, t.movement_id) AS invoice_number,
       t.from_site_id,
       CASE WHEN f.display_name IS NOT NULL AND trim(f.display_name) <> '' THEN f.display_name ELSE f.name END AS from_site_name,
       t.site_id,
       CASE WHEN s.display_name IS NOT NULL AND trim(s.display_name) <> '' THEN s.display_name ELSE s.name END AS site_name,
       t.created_at, t.approved_at, CAST(len(t.lines) AS BIGINT) AS line_count,
       CAST(coalesce(CASE WHEN t.is_approved THEN t.net_amount ELSE t.line_net END, 0) AS DECIMAL(38,4)) AS ex_gst,
       CAST(coalesce(CASE WHEN t.is_approved THEN t.tax_amount ELSE t.line_net * t.rate END, 0) AS DECIMAL(38,4)) AS gst,
       CAST(coalesce(CASE WHEN t.is_approved THEN t.gross_amount ELSE t.line_net + t.line_net * t.rate END, 0) AS DECIMAL(38,4)) AS total,
       t.is_approved, t.created_by_name, t.approved_by_name, t.comment
FROM t LEFT JOIN site s ON s.site_id = t.site_id LEFT JOIN site f ON f.site_id = t.from_site_id
