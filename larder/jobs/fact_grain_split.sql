-- What the fact holds by date period, grain and month, each id counted once.
WITH rows AS (
  SELECT DISTINCT * FROM sales_fact
), grains AS (
  SELECT *, concat_ws('+',
    CASE WHEN coalesce(pos_id, 0) <> 0 THEN 'pos_id' END, CASE WHEN trim(coalesce(pod, '')) <> '' THEN 'pod' END,
    CASE WHEN coalesce(product_id, 0) <> 0 THEN 'product_id' END, CASE WHEN coalesce(tender_type_id, 0) <> 0 THEN 'tender_type_id' END,
    CASE WHEN coalesce(operation_id, 0) <> 0 THEN 'operation_id' END, CASE WHEN coalesce(operation_kind_id, 0) <> 0 THEN 'operation_kind_id' END,
    CASE WHEN coalesce(cash_drawer_id, 0) <> 0 THEN 'cash_drawer_id' END, CASE WHEN coalesce(sale_type_id, 0) <> 0 THEN 'sale_type_id' END) AS dims
  FROM rows
)
SELECT date_period_dim_id, CASE WHEN dims = '' THEN 'site' ELSE dims END AS grain, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
       count(*) AS row_count, sum(net_amount) AS net_amount, sum(coalesce(tax_amount, 0)) AS tax_amount, sum(transaction_count) AS transaction_count
FROM grains GROUP BY ALL
