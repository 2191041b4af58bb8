-- Year-over-year net sales per site, day and pod with site-day, pod and grand totals.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, pod, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
),
b AS (SELECT min(calendar_date) AS lo, max(calendar_date) AS hi FROM s),
u AS (
  SELECT site_id, calendar_date AS d, pod, net_amount AS cy_net, CAST(0 AS DECIMAL(18,4)) AS py_net FROM s
  UNION ALL
  SELECT site_id, CAST(calendar_date + 364 AS DATE), pod, 0, net_amount FROM s, b
  WHERE calendar_date + 364 <= b.hi
),
g AS (
  SELECT site_id, d, pod, GROUPING(site_id, d, pod) AS gid, sum(cy_net) AS cy, sum(py_net) AS py
  FROM u GROUP BY GROUPING SETS ((site_id, d, pod), (site_id, d), (pod), ())
),
p AS (
  SELECT *, max(CASE WHEN gid IN (1, 7) THEN cy END)
              OVER (PARTITION BY coalesce(site_id, 0), d) AS parent
  FROM g
)
SELECT d AS calendar_date,
       coalesce(p.site_id, 0) AS site_id,
       CASE WHEN gid >= 6 THEN 'Grand Totals' ELSE coalesce(st.display_name, st.name) END AS site_name,
       CASE WHEN gid IN (1, 7) THEN 'Total' ELSE pod END AS pod,
       CAST(cy AS DECIMAL(38,4)) AS value,
       CASE WHEN coalesce(parent, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(cy AS DOUBLE) / CAST(parent AS DOUBLE) END AS percent_total,
       CASE WHEN coalesce(py, 0) = 0 THEN 0.0 ELSE 100.0 * (CAST(cy AS DOUBLE) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS percent_inc,
       (CASE WHEN gid IN (1, 7) THEN 0 WHEN pod = 'CSO' THEN 1 WHEN pod = 'DT' THEN 2 WHEN pod = 'FC' THEN 3 ELSE 99 END)
         - CASE WHEN gid >= 6 THEN 50 ELSE 0 END AS sort_order
FROM p LEFT JOIN site st ON st.site_id = p.site_id
