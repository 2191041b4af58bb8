-- Site rollup rows whose stored calendar date differs from the local date of the timestamp.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, date_time, net_amount
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND (pod IS NULL OR pod = '') AND coalesce(pos_id, 0) = 0
), l AS (
  SELECT *, CAST((date_time AT TIME ZONE 'UTC') AT TIME ZONE 'Pacific/Auckland' AS DATE) AS local_date FROM s
)
SELECT site_id, calendar_date, local_date, count(*) AS rows, sum(net_amount) AS net_amount
FROM l WHERE local_date <> calendar_date GROUP BY ALL
