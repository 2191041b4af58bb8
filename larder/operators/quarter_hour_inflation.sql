-- Quarter-hour buckets per terminal: rows, sums, duplicate status and transaction inflation.
SELECT site_id, pod, pos_id, time_bucket(INTERVAL 15 MINUTE, date_time) AS bucket_start,
       count(*) AS rows, sum(transaction_count) AS transactions, sum(net_amount) AS net_amount,
       CASE WHEN count(*) > 1 THEN 'DUPLICATE' ELSE 'OK' END AS status,
       sum(transaction_count) - max(transaction_count) AS inflation
FROM sales_fact
WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
  AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
  AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
  AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
GROUP BY ALL
