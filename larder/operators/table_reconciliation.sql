-- Movement headers against the sum of their lines.
WITH lines AS (
  SELECT movement_id, sum(l.net_amount) AS actual
  FROM (SELECT movement_id, unnest(lines) AS l FROM stock_movement) GROUP BY movement_id
), headers AS (
  SELECT movement_id, sum(net_amount) AS expected FROM stock_movement GROUP BY movement_id
)
SELECT CAST(movement_id AS VARCHAR) AS row_key, 'net_amount' AS measure, expected, actual, actual - expected AS difference,
       CASE WHEN l.movement_id IS NULL THEN 'missing' ELSE 'different' END AS status
FROM headers h LEFT JOIN lines l USING (movement_id)
WHERE l.movement_id IS NULL OR NOT (coalesce(abs(actual - expected) < 0.01, false) OR (expected IS NULL AND actual IS NULL))
