-- Distinct pods of the pod slice with display names, numbered alphabetically after a Total row.
WITH p AS (
  SELECT DISTINCT pod FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND pod IS NOT NULL AND pod <> ''
)
SELECT 'Total' AS pod_id, 'Total' AS pod_name, 0 AS sort_order
UNION ALL
SELECT pod, CASE pod WHEN 'FC' THEN 'Counter' WHEN 'DT' THEN 'Drive-Thru' WHEN 'CSO' THEN 'Kiosk'
                     WHEN 'DELIVERY' THEN 'Delivery' ELSE pod END,
       CAST(row_number() OVER (ORDER BY pod) AS INTEGER)
FROM p
