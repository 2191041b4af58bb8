-- Every date of the slice's range by every pod active at the site, zero-filled, with a daily total (net dollars view).
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, pod, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND pos_id IS NOT NULL AND pod IS NOT NULL AND pod <> ''
),
daily AS (SELECT site_id, calendar_date AS d, pod, sum(net_amount) AS net, sum(transaction_count) AS tx FROM s GROUP BY ALL),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM daily),
active AS (
  SELECT site_id, pod, row_number() OVER (PARTITION BY site_id ORDER BY pod) AS sort_order
  FROM (SELECT DISTINCT site_id, pod FROM daily WHERE tx > 0 OR net <> 0)
),
grid AS (
  SELECT a.site_id, a.pod, a.sort_order, CAST(x.d AS DATE) AS d
  FROM active a, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) x(d)
),
cells AS (
  SELECT g.site_id, g.d, g.pod, g.sort_order,
         coalesce(c.net, 0) AS cy, coalesce(p.net, 0) AS py
  FROM grid g
  LEFT JOIN daily c ON c.site_id = g.site_id AND c.d = g.d AND c.pod = g.pod
  LEFT JOIN daily p ON p.site_id = g.site_id AND p.d = g.d - 364 AND p.pod = g.pod
),
allrows AS (
  SELECT site_id, d, pod, sort_order, cy, py FROM cells
  UNION ALL
  SELECT site_id, d, 'Total', 0, sum(cy), sum(py) FROM cells GROUP BY site_id, d
),
t AS (SELECT *, max(CASE WHEN pod = 'Total' THEN cy END) OVER (PARTITION BY site_id, d) AS parent FROM allrows)
SELECT site_id, d AS calendar_date, pod, CAST(cy AS DECIMAL(38,4)) AS value,
       CASE WHEN parent = 0 THEN 0.0 ELSE 100.0 * CAST(cy AS DOUBLE) / CAST(parent AS DOUBLE) END AS percent_total,
       CASE WHEN py = 0 THEN 0.0 ELSE 100.0 * (CAST(cy AS DOUBLE) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS percent_inc,
       CAST(sort_order AS INTEGER) AS sort_order
FROM t
