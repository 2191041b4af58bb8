-- Year-over-year net sales per site, day and local day part (four parts per site-day), with totals.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, date_time, net_amount
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
),
p AS (
  SELECT *, hour(timezone('Pacific/Auckland', timezone('UTC', date_time))) AS hr FROM s
),
lbl AS (
  SELECT site_id, calendar_date, net_amount,
         CASE WHEN hr <= 4 THEN 'Overnight (00-05)' WHEN hr <= 10 THEN 'Breakfast (05-11)'
              WHEN hr <= 16 THEN 'Day (11-17)' ELSE 'Night (17-24)' END AS part
  FROM p
),
b AS (SELECT min(calendar_date) AS lo, max(calendar_date) AS hi FROM s),
u AS (
  SELECT site_id, calendar_date AS d, part, net_amount AS cy, CAST(0 AS DECIMAL(18,4)) AS py FROM lbl
  UNION ALL
  SELECT site_id, CAST(calendar_date + 364 AS DATE), part, 0, net_amount FROM lbl, b WHERE calendar_date + 364 <= b.hi
),
parts(part, weight) AS (VALUES ('Overnight (00-05)', 1), ('Breakfast (05-11)', 2), ('Day (11-17)', 3), ('Night (17-24)', 4)),
grid AS (SELECT DISTINCT u.site_id, u.d, parts.part FROM u, parts),
cells AS (
  SELECT g.site_id, g.d, g.part, coalesce(sum(u.cy), 0) AS cy, coalesce(sum(u.py), 0) AS py
  FROM grid g LEFT JOIN u ON u.site_id = g.site_id AND u.d = g.d AND u.part = g.part
  GROUP BY g.site_id, g.d, g.part
),
g AS (
  SELECT site_id, d, part, GROUPING(site_id, d, part) AS gid, sum(cy) AS cy, sum(py) AS py
  FROM cells GROUP BY GROUPING SETS ((site_id, d, part), (site_id, d), (part), ())
),
t AS (
  SELECT *, max(CASE WHEN gid IN (1, 7) THEN cy END) OVER (PARTITION BY coalesce(site_id, 0), d) AS parent FROM g
)
SELECT t.d AS calendar_date, coalesce(t.site_id, 0) AS site_id,
       CASE WHEN gid >= 6 THEN 'Grand Totals' ELSE coalesce(st.display_name, st.name) END AS site_name,
       CASE WHEN gid IN (1, 7) THEN 'Total (00-24)' ELSE t.part END AS day_part,
       CAST(cy AS DECIMAL(38,4)) AS value,
       CASE WHEN coalesce(parent, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(cy AS DOUBLE) / CAST(parent AS DOUBLE) END AS percent_total,
       CASE WHEN coalesce(py, 0) = 0 THEN 0.0 ELSE 100.0 * (CAST(cy AS DOUBLE) - CAST(py AS DOUBLE)) / CAST(py AS DOUBLE) END AS percent_inc,
       CAST(coalesce(parts.weight, 0) - CASE WHEN gid >= 6 THEN 50 ELSE 0 END AS INTEGER) AS sort_order
FROM t LEFT JOIN site st ON st.site_id = t.site_id LEFT JOIN parts ON parts.part = t.part AND gid IN (0, 6)
