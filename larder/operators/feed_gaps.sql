-- Due dates without a row of the site, grouped into unbroken runs.
WITH present AS (
  SELECT DISTINCT 'sales_fact' AS source, site_id, calendar_date AS day FROM sales_fact
  UNION ALL SELECT DISTINCT 'product_mix', site_id, calendar_date FROM product_mix
  UNION ALL SELECT DISTINCT 'op_period', site_id, bus_date FROM op_period
  UNION ALL SELECT DISTINCT 'stock_balance', site_id, business_date FROM stock_balance
), calendar AS (
  SELECT source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM present GROUP BY source
), missing AS (
  SELECT c.source, s.site_id, c.day FROM calendar c JOIN site s ON c.day >= s.opened_on
  ANTI JOIN present p ON p.source = c.source AND p.site_id = s.site_id AND p.day = c.day
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY source, site_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT source, site_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS days
FROM runs GROUP BY source, site_id, run
