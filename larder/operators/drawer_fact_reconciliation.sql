-- Per period and terminal, drawer takings beside tax and sales from the fact table.
WITH tend AS (
  SELECT dt.drawer_id,
         coalesce(sum(dt.refund_amount) FILTER (WHERE tt.is_cash), 0)
           + coalesce(sum(dt.refund_amount) FILTER (WHERE tt.tender_code IN (10, 13, 16, 19, 21)), 0) AS refunds,
         coalesce(sum(dt.counted_amount) FILTER (WHERE tt.category = 'TENDER_GIFT_COUPON'), 0) AS gift
  FROM drawer_tender dt LEFT JOIN tender_type tt ON tt.id = dt.tender_type_id GROUP BY dt.drawer_id
), d AS (
  SELECT cd.period_id, cd.pos_id, sum(cd.final_gt - cd.initial_gt) AS difference,
         sum(coalesce(tend.refunds, 0)) AS refunds, sum(coalesce(tend.gift, 0)) AS gift_sales,
         sum(cd.tax_amount) AS drawer_tax
  FROM cash_drawer cd LEFT JOIN tend ON tend.drawer_id = cd.drawer_id GROUP BY ALL
), f AS (
  SELECT period_id, pos_id, sum(tax_amount) AS fact_tax, sum(net_amount) AS fact_net,
         sum(net_amount) FILTER (WHERE product_sale_type_id = 2) AS fact_non_product
  FROM (SELECT DISTINCT id, period_id, pos_id, product_sale_type_id, net_amount, tax_amount FROM sales_fact
        WHERE date_period_dim_id = 15 AND product_sale_type_id IS NOT NULL
          AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
          AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
          AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> '')
  GROUP BY ALL
)
SELECT d.period_id, d.pos_id, difference, refunds, gift_sales, difference - refunds - gift_sales AS drawer_gross,
       drawer_tax, difference - refunds - gift_sales - drawer_tax AS drawer_net, fact_tax, fact_net, fact_non_product
FROM d LEFT JOIN f ON f.period_id = d.period_id AND f.pos_id = d.pos_id
