-- Days in which MOP, delivery (by business date) and café sales (by calendar date) are all positive, per site.
WITH t AS (
  SELECT o.site_id, o.bus_date AS b, x.t.counted_amount AS amt,
         upper(trim(tt.name)) = 'MOP' AS is_mop, coalesce(tt.is_delivery, false) AS is_del
  FROM op_period o, (SELECT unnest(tenders) AS t) x
  JOIN tender_type tt ON tt.id = x.t.tender_type_id
),
tb AS (
  SELECT site_id, b, sum(CASE WHEN is_mop THEN amt END) AS mop, sum(CASE WHEN is_del THEN amt END) AS delivery
  FROM t GROUP BY ALL
),
p AS (
  SELECT DISTINCT f.id, f.site_id, f.calendar_date, f.net_amount
  FROM sales_fact f JOIN site s ON s.site_id = f.site_id
  JOIN menu_item m ON m.product_id = f.product_id AND m.concept_id = s.concept_id
  WHERE f.date_period_dim_id = 15 AND f.fact_type_id = 2 AND coalesce(f.pos_id, 0) = 0
    AND coalesce(f.operation_kind_id, 0) = 0 AND coalesce(f.sale_type_id, 0) = 0 AND m.is_cafe
),
cb AS (SELECT site_id, calendar_date AS b, sum(net_amount) AS cafe FROM p GROUP BY ALL)
SELECT tb.site_id, tb.b AS bucket_start, CAST(mop AS DECIMAL(38,4)) AS mop,
       CAST(delivery AS DECIMAL(38,4)) AS delivery, CAST(cafe AS DECIMAL(38,4)) AS cafe
FROM tb JOIN cb ON cb.site_id = tb.site_id AND cb.b = tb.b
WHERE mop > 0 AND delivery > 0 AND cafe > 0
