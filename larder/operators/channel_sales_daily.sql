-- Per operating period: MOP and delivery counted tenders and café product sales, three zero-filled rows.
WITH t AS (
  SELECT o.period_id, x.t.counted_amount AS amt, x.t.transaction_count AS tx,
         upper(trim(tt.name)) = 'MOP' AS is_mop, coalesce(tt.is_delivery, false) AS is_del
  FROM op_period o, (SELECT unnest(tenders) AS t) x
  JOIN tender_type tt ON tt.id = x.t.tender_type_id
),
tp AS (
  SELECT period_id,
         sum(CASE WHEN is_mop THEN amt END) AS mop_net, sum(CASE WHEN is_mop THEN tx END) AS mop_tx,
         sum(CASE WHEN is_del THEN amt END) AS del_net, sum(CASE WHEN is_del THEN tx END) AS del_tx
  FROM t GROUP BY period_id
),
p AS (
  SELECT DISTINCT f.id, f.period_id, f.net_amount, f.transaction_count
  FROM sales_fact f JOIN site s ON s.site_id = f.site_id
  JOIN menu_item m ON m.product_id = f.product_id AND m.concept_id = s.concept_id
  WHERE f.date_period_dim_id = 15 AND f.fact_type_id = 2 AND coalesce(f.pos_id, 0) = 0
    AND coalesce(f.operation_kind_id, 0) = 0 AND coalesce(f.sale_type_id, 0) = 0 AND m.is_cafe
),
cp AS (SELECT period_id, sum(net_amount) AS net, sum(transaction_count) AS tx FROM p GROUP BY period_id)
SELECT o.site_id, o.bus_date, 'MOP' AS label, CAST(coalesce(tp.mop_net, 0) AS DECIMAL(38,4)) AS net_sales,
       CAST(coalesce(tp.mop_tx, 0) AS BIGINT) AS transactions, false AS is_calendar_day
FROM op_period o LEFT JOIN tp USING (period_id)
UNION ALL
SELECT o.site_id, o.bus_date, 'Delivery', CAST(coalesce(tp.del_net, 0) AS DECIMAL(38,4)),
       CAST(coalesce(tp.del_tx, 0) AS BIGINT), false
FROM op_period o LEFT JOIN tp USING (period_id)
UNION ALL
SELECT o.site_id, o.bus_date, 'McCafe', CAST(coalesce(cp.net, 0) AS DECIMAL(38,4)),
       CAST(coalesce(cp.tx, 0) AS BIGINT), true
FROM op_period o LEFT JOIN cp USING (period_id)
