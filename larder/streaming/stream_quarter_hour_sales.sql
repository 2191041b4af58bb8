-- Terminal sales per site, pod and quarter hour over rows loaded at most 30 days after their time, ids counted once.
WITH s AS (
  SELECT DISTINCT id, site_id, pod, date_time, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
    AND NOT (loaded_at > date_time + INTERVAL 30 DAY)
)
SELECT site_id, pod,
       date_trunc('hour', date_time) + INTERVAL 1 MINUTE * (15 * floor(minute(date_time) / 15)) AS bucket_start,
       CAST(sum(net_amount) AS DECIMAL(38,4)) AS net_amount, CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
       count(*) AS row_count
FROM s GROUP BY ALL
