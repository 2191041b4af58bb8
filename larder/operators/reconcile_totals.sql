-- Site-day totals of site rollup rows against the sums of terminal rows.
WITH base AS (
  SELECT DISTINCT id, site_id, calendar_date, pos_id, pod, net_amount, transaction_count
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
), e AS (
  SELECT site_id, calendar_date, sum(net_amount) AS expected_net, sum(transaction_count) AS expected_tx
  FROM base WHERE (pod IS NULL OR pod = '') AND coalesce(pos_id, 0) = 0 GROUP BY ALL
), a AS (
  SELECT site_id, calendar_date, sum(net_amount) AS actual_net, sum(transaction_count) AS actual_tx
  FROM base WHERE coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> '' GROUP BY ALL
)
SELECT coalesce(e.site_id, a.site_id) AS site_id, coalesce(e.calendar_date, a.calendar_date) AS calendar_date,
       expected_net, actual_net, actual_net - expected_net AS net_diff,
       CAST(expected_tx AS BIGINT) AS expected_tx, CAST(actual_tx AS BIGINT) AS actual_tx,
       CAST(actual_tx - expected_tx AS BIGINT) AS tx_diff,
       CASE WHEN expected_net IS NULL OR actual_net IS NULL THEN 'MISSING'
            WHEN abs(actual_net - expected_net) < 0.01 AND actual_tx = expected_tx THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM e FULL OUTER JOIN a ON e.site_id = a.site_id AND e.calendar_date = a.calendar_date
