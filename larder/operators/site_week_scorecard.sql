-- Per site and Monday-start week: terminal sales and guests, cash variance, waste cost and stock variance dollars.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
),
u AS (
  SELECT site_id, CAST(date_trunc('week', calendar_date) AS DATE) AS w, net_amount AS sales,
         CAST(transaction_count AS BIGINT) AS guests, NULL AS cv, NULL AS wc, NULL AS sv FROM s
  UNION ALL
  SELECT site_id, CAST(date_trunc('week', bus_date) AS DATE), NULL, NULL, total_variance, NULL, NULL FROM op_period
  UNION ALL
  SELECT site_id, CAST(date_trunc('week', business_date) AS DATE), NULL, NULL, NULL, x.waste_qty * x.cost_per_unit, NULL
  FROM stock_balance, unnest(waste) u(x)
  UNION ALL
  SELECT site_id, CAST(date_trunc('week', business_date) AS DATE), NULL, NULL, NULL, NULL,
         (actual_closed_qty - theo_closed_qty) * item_cost_at_close
  FROM stock_balance WHERE close_qty_is_actual AND actual_closed_qty IS NOT NULL
)
SELECT site_id, w AS week_start, CAST(sum(sales) AS DECIMAL(38,4)) AS sales, CAST(sum(guests) AS BIGINT) AS guests,
       CAST(sum(cv) AS DECIMAL(38,4)) AS cash_variance, CAST(sum(wc) AS DECIMAL(38,4)) AS waste_cost,
       CAST(sum(sv) AS DECIMAL(38,4)) AS stock_var_dollar
FROM u GROUP BY site_id, w
