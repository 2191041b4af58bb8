-- Hourly forecast spread over the 96 quarter hours of each business day pro rata to product sales, per pod.
WITH p AS (
  SELECT DISTINCT f.id, f.site_id, f.date_time, f.pod, f.net_amount
  FROM sales_fact f JOIN site s ON s.site_id = f.site_id
  JOIN menu_item m ON m.product_id = f.product_id AND m.concept_id = s.concept_id
  WHERE f.date_period_dim_id = 15 AND f.fact_type_id = 2 AND coalesce(f.pos_id, 0) = 0
    AND coalesce(f.operation_kind_id, 0) = 0 AND coalesce(f.sale_type_id, 0) = 0
),
slots AS (
  SELECT site_id, pod, date_time, sum(net_amount) AS sales,
         CAST(date_time - INTERVAL 4 HOUR AS DATE) AS bday
  FROM p GROUP BY ALL
),
hs AS (
  SELECT *, sum(sales) OVER (PARTITION BY site_id, date_trunc('hour', date_time)) AS hour_sales FROM slots
),
groups AS (SELECT DISTINCT site_id, bday, pod FROM slots),
grid AS (
  SELECT site_id, bday, pod, CAST(bday AS TIMESTAMP) + INTERVAL 4 HOUR + i * INTERVAL 15 MINUTE AS ts
  FROM groups, range(96) r(i)
)
SELECT g.site_id, g.bday AS business_date, g.pod, strftime(g.ts + INTERVAL 15 MINUTE, '%H:%M') AS qtr_hr,
       CAST(coalesce(h.sales, 0) AS DECIMAL(38,4)) AS product_sales,
       CAST(CASE WHEN coalesce(h.hour_sales, 0) = 0 OR fc.projected_sales_excl_tax IS NULL THEN 0
                 ELSE round(CAST(fc.projected_sales_excl_tax AS DOUBLE) / CAST(h.hour_sales AS DOUBLE)
                            * CAST(h.sales AS DOUBLE), 2) END AS DECIMAL(38,2)) AS projected_product_sales
FROM grid g
LEFT JOIN hs h ON h.site_id = g.site_id AND h.date_time = g.ts AND h.pod IS NOT DISTINCT FROM g.pod
LEFT JOIN sales_forecast fc ON fc.site_id = g.site_id AND fc.start_date_time = date_trunc('hour', g.ts)
