-- Per site, terminal, pod and sale type: terminal-slice rows and sums, and rows other filters exclude.
WITH r AS (
  SELECT DISTINCT * FROM sales_fact
  WHERE coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
), f AS (
  SELECT *, (date_period_dim_id = 15 AND product_id IS NULL AND tender_type_id IS NULL
             AND operation_id IS NULL AND operation_kind_id IS NULL AND cash_drawer_id IS NULL
             AND sale_type_id IS NULL) AS in_slice
  FROM r
)
SELECT site_id, pos_id, pod, product_sale_type_id,
       count(*) FILTER (WHERE in_slice) AS rows,
       sum(tax_amount) FILTER (WHERE in_slice) AS tax,
       sum(net_amount) FILTER (WHERE in_slice) AS net,
       sum(net_amount + coalesce(tax_amount, 0)) FILTER (WHERE in_slice) AS gross,
       count(product_id) AS excluded_product, count(tender_type_id) AS excluded_tender,
       count(operation_id) AS excluded_operation
FROM f GROUP BY ALL
