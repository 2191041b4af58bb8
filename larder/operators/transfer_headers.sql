-- Transfer headers with both approvals; amounts fall back to line totals when NULL or 0.
WITH t AS (
  SELECT m.*, CASE WHEN upper(trim(r.country_code)) IN ('NZ', 'FJ') THEN 0.15 ELSE 0.10 END AS rate,
         (SELECT coalesce(sum(coalesce(x.net_amount, 0)), 0) FROM unnest(m.lines) u(x)) AS line_net
  FROM stock_movement m LEFT JOIN site r ON r.site_id = m.site_id
  WHERE m.movement_type_id = 2
)
SELECT movement_id, site_id, from_site_id, is_approved,
       created_by_name AS sender_approved_by, created_at AS sender_approved_at,
       approved_by_name AS receiver_approved_by, approved_at AS receiver_approved_at,
       CAST(CASE WHEN coalesce(net_amount, 0) = 0 THEN line_net ELSE net_amount END AS DECIMAL(38,4)) AS net_amount,
       CAST(CASE WHEN coalesce(tax_amount, 0) = 0 THEN line_net * rate ELSE tax_amount END AS DECIMAL(38,4)) AS tax_amount,
       CAST(CASE WHEN coalesce(gross_amount, 0) = 0 THEN line_net + line_net * rate ELSE gross_amount END AS DECIMAL(38,4)) AS gross_amount,
       comment
FROM t
