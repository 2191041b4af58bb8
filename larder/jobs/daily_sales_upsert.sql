-- Daily terminal sales per site, date and pod over the whole feed, ids counted once.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, pod, net_amount, tax_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
)
SELECT site_id, calendar_date, pod, CAST(sum(net_amount) AS DECIMAL(38,4)) AS net_amount,
       CAST(sum(coalesce(tax_amount, 0)) AS DECIMAL(38,4)) AS tax_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count, count(*) AS row_count
FROM s GROUP BY ALL
