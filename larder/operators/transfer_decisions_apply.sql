-- Transfers after their receivers' first valid decisions; declined ones are gone.
WITH t AS (
  SELECT *, coalesce(list_sum(list_transform(lines, lambda l: coalesce(l.net_amount, 0))), 0) AS net
  FROM stock_movement WHERE movement_type_id = 2
), d AS (
  SELECT d.*, lower(trim(d.decision)) AS word FROM transfer_decision d
  JOIN t ON t.movement_id = d.movement_id AND t.site_id = d.site_id AND t.is_approved = false
  WHERE lower(trim(d.decision)) IN ('approve', 'decline')
  QUALIFY row_number() OVER (PARTITION BY d.movement_id ORDER BY decided_at, decision_id) = 1
), r AS (
  SELECT t.*, d.word, d.decided_at, d.decided_by, d.decided_by_name,
         round(t.net * CASE WHEN s.country_code IN ('NZ', 'FJ') THEN 0.15 ELSE 0.10 END, 4) AS tax
  FROM t LEFT JOIN d USING (movement_id) LEFT JOIN site s ON s.site_id = t.site_id
  WHERE d.word IS DISTINCT FROM 'decline'
)
SELECT movement_id, site_id, from_site_id,
       CASE WHEN word IS NULL THEN movement_date
            ELSE CAST(decided_at AT TIME ZONE 'UTC' AT TIME ZONE 'Pacific/Auckland' AS DATE) END AS movement_date,
       CASE WHEN word IS NULL THEN is_approved ELSE true END AS is_approved,
       CASE WHEN word IS NULL THEN approved_by ELSE decided_by END AS approved_by,
       CASE WHEN word IS NULL THEN approved_by_name ELSE decided_by_name END AS approved_by_name,
       CASE WHEN word IS NULL THEN approved_at ELSE decided_at END AS approved_at,
       CASE WHEN word IS NULL THEN net_amount ELSE net END AS net_amount,
       CASE WHEN word IS NULL THEN tax_amount ELSE tax END AS tax_amount,
       CASE WHEN word IS NULL THEN gross_amount ELSE net + tax END AS gross_amount
FROM r
