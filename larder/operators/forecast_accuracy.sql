-- Per site and day, stored hourly forecasts against actual product sales of the same hour.
WITH p AS (
  SELECT DISTINCT f.id, f.site_id, f.date_time, f.net_amount
  FROM sales_fact f JOIN site s ON s.site_id = f.site_id
  JOIN menu_item m ON m.product_id = f.product_id AND m.concept_id = s.concept_id
  WHERE f.date_period_dim_id = 15 AND f.fact_type_id = 2 AND coalesce(f.pos_id, 0) = 0
    AND coalesce(f.operation_kind_id, 0) = 0 AND coalesce(f.sale_type_id, 0) = 0
),
a AS (SELECT site_id, date_trunc('hour', date_time) AS h, sum(net_amount) AS actual FROM p GROUP BY ALL),
j AS (
  SELECT fc.site_id, CAST(fc.start_date_time AS DATE) AS d, fc.projected_sales_excl_tax AS forecast,
         coalesce(a.actual, 0) AS actual
  FROM sales_forecast fc LEFT JOIN a ON a.site_id = fc.site_id AND a.h = fc.start_date_time
  WHERE fc.projected_sales_excl_tax IS NOT NULL
)
SELECT site_id, d AS forecast_date, count(*) AS hours, CAST(sum(forecast) AS DECIMAL(38,4)) AS forecast,
       CAST(sum(actual) AS DECIMAL(38,4)) AS actual, CAST(sum(abs(forecast - actual)) AS DECIMAL(38,4)) AS abs_error,
       CASE WHEN sum(actual) = 0 THEN NULL ELSE 100.0 * CAST(sum(abs(forecast - actual)) AS DOUBLE) / CAST(sum(actual) AS DOUBLE) END AS ape
FROM j GROUP BY site_id, d
