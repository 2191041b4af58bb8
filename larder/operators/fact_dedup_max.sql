-- Overlapping terminal rows collapsed by the maximum of each measure.
SELECT site_id, calendar_date, pos_id, pod, date_time,
       max(transaction_count) AS transaction_count, max(net_amount) AS net_amount, max(tax_amount) AS tax_amount
FROM sales_fact
WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
  AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
  AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
  AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
GROUP BY site_id, calendar_date, pos_id, pod, date_time
