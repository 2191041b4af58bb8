-- Terminals with a drawer session but no terminal row in the sales fact.
WITH term AS (
  SELECT period_id, t.pos_id AS pos_id, max(t.pod) AS pod
  FROM (SELECT period_id, unnest(terminals) AS t FROM op_period) GROUP BY ALL
), d AS (SELECT DISTINCT period_id, pos_id FROM cash_drawer)
SELECT d.period_id, d.pos_id, term.pod
FROM d LEFT JOIN term ON term.period_id = d.period_id AND term.pos_id = d.pos_id
WHERE NOT EXISTS (
  SELECT 1 FROM sales_fact f
  WHERE f.period_id = d.period_id AND f.pos_id = d.pos_id
    AND f.date_period_dim_id = 15 AND f.product_sale_type_id IS NOT NULL
    AND f.product_id IS NULL AND f.tender_type_id IS NULL AND f.operation_id IS NULL
    AND f.operation_kind_id IS NULL AND f.cash_drawer_id IS NULL AND f.sale_type_id IS NULL
    AND coalesce(f.pos_id, 0) <> 0 AND f.pod IS NOT NULL AND f.pod <> '')
