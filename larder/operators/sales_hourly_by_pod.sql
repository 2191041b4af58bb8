-- Per site-day: local hour by active pod grid with hour, pod and day totals (net dollars view).
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, date_time, pod, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND pod IS NOT NULL AND pod <> ''
),
h AS (
  SELECT site_id, calendar_date AS d, pod,
         hour(timezone('Pacific/Auckland', timezone('UTC', date_time))) AS hr,
         sum(net_amount) AS net, sum(transaction_count) AS tx
  FROM s GROUP BY ALL
),
active AS (
  SELECT site_id, d, pod FROM h GROUP BY ALL HAVING bool_or(net <> 0 OR tx > 0)
),
cells AS (
  SELECT a.site_id, a.d, a.pod, t.hr,
         coalesce(c.net, 0) AS cy_net, coalesce(c.tx, 0) AS cy_tx,
         coalesce(p.net, 0) AS py_net, coalesce(p.tx, 0) AS py_tx
  FROM active a CROSS JOIN range(24) t(hr)
  LEFT JOIN h c ON c.site_id = a.site_id AND c.d = a.d AND c.pod = a.pod AND c.hr = t.hr
  LEFT JOIN h p ON p.site_id = a.site_id AND p.d = a.d - 364 AND p.pod = a.pod AND p.hr = t.hr
),
g AS (
  SELECT site_id, d,
         CASE WHEN GROUPING(hr) = 1 THEN 'Total Day' ELSE printf('%02d-%02d', hr, hr + 1) END AS hour,
         CASE WHEN GROUPING(pod) = 1 THEN 'Total' ELSE pod END AS pod,
         sum(cy_net) AS cy, sum(py_net) AS py
  FROM cells
  GROUP BY GROUPING SETS ((site_id, d, hr, pod), (site_id, d, hr), (site_id, d, pod), (site_id, d))
),
p AS (
  SELECT *, max(CASE WHEN pod = 'Total' THEN cy END) OVER (PARTITION BY site_id, d, hour) AS parent FROM g
)
SELECT site_id, d AS calendar_date, hour, pod,
       CAST(cy AS DECIMAL(38,4)) AS value,
       CASE WHEN pod = 'Total' OR coalesce(parent, 0) = 0 THEN 0.0
            ELSE 100.0 * CAST(cy AS DOUBLE) / CAST(parent AS DOUBLE) END AS percent_total,
       CASE WHEN py = 0 THEN 0.0 ELSE 100.0 * (CAST(cy AS DOUBLE) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS percent_inc
FROM p
