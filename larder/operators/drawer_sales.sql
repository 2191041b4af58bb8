-- Drawer takings split into refunds, gift sales, tax, net, non-product and product sales, with a total per period.
WITH term AS (
  SELECT period_id, t.pos_id AS pos_id, max(t.pod) AS pod
  FROM (SELECT period_id, unnest(terminals) AS t FROM op_period) GROUP BY ALL
), tend AS (
  SELECT dt.drawer_id,
         coalesce(sum(dt.refund_amount) FILTER (WHERE tt.is_cash), 0) AS cash_refund,
         coalesce(sum(dt.refund_amount) FILTER (WHERE tt.tender_code IN (10, 13, 16, 19, 21)), 0) AS eftpos_refund
  FROM drawer_tender dt LEFT JOIN tender_type tt ON tt.id = dt.tender_type_id GROUP BY dt.drawer_id
), d AS (
  SELECT cd.period_id, cd.drawer_id, cd.pos_id, term.pod, cd.final_gt AS close_gt, cd.initial_gt AS open_gt,
         cd.final_gt - cd.initial_gt AS difference,
         coalesce(tend.cash_refund, 0) AS cash_refund, coalesce(tend.eftpos_refund, 0) AS eftpos_refund,
         cd.gift_coupon_sales AS gc_sold,
         cd.final_gt - cd.initial_gt - coalesce(tend.cash_refund, 0) - coalesce(tend.eftpos_refund, 0)
           - cd.gift_coupon_sales AS gross_sales,
         cd.tax_amount AS gst, cd.non_product_sales AS non_prod_sales
  FROM cash_drawer cd
  JOIN term ON term.period_id = cd.period_id AND term.pos_id = cd.pos_id
  LEFT JOIN tend ON tend.drawer_id = cd.drawer_id
), detail AS (
  SELECT *, gross_sales - gst AS net_sales, gross_sales - gst - non_prod_sales AS product_sales, 0 AS sort_order FROM d
)
SELECT period_id, drawer_id, pos_id, pod, close_gt, open_gt, difference, cash_refund, eftpos_refund, gc_sold,
       gross_sales, gst, net_sales, non_prod_sales, product_sales, sort_order FROM detail
UNION ALL
SELECT period_id, NULL, NULL, NULL, NULL, NULL, sum(difference), sum(cash_refund), sum(eftpos_refund), sum(gc_sold),
       sum(gross_sales), sum(gst), sum(net_sales), sum(non_prod_sales), sum(product_sales), 1
FROM detail GROUP BY period_id
