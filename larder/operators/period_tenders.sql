-- Long tender grid per site and business date with expected, per-tender counted, actual, variance and information rows.
WITH tenders AS (
  SELECT period_id, site_id, bus_date, t.tender_type_id AS tender_type_id, t.expected_amount AS expected_amount,
         t.counted_amount AS counted_amount
  FROM (SELECT period_id, site_id, bus_date, unnest(tenders) AS t FROM op_period)
), used AS (
  SELECT DISTINCT u.tender_type_id, tt.name, tt.sort_order
  FROM tenders u JOIN tender_type tt ON tt.id = u.tender_type_id
), b AS (SELECT min(bus_date) AS lo, max(bus_date) AS hi FROM op_period),
grid AS (
  SELECT s.site_id, CAST(d.bus_date AS DATE) AS bus_date
  FROM (SELECT DISTINCT site_id FROM op_period) s,
       (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS bus_date FROM b) d
), pt AS (
  SELECT site_id, bus_date, tender_type_id, sum(counted_amount) AS v FROM tenders GROUP BY ALL
), day AS (
  SELECT site_id, bus_date, sum(expected_amount) AS expected, sum(counted_amount) AS actual FROM tenders GROUP BY ALL
), stored AS (
  SELECT site_id, bus_date, sum(total_variance) AS variance FROM op_period GROUP BY ALL
), detail AS (
  SELECT g.site_id, g.bus_date, u.tender_type_id, u.name, 50 + coalesce(u.sort_order, 999) AS sort_order,
         coalesce(pt.v, 0) AS v
  FROM grid g CROSS JOIN used u
  LEFT JOIN pt ON pt.site_id = g.site_id AND pt.bus_date = g.bus_date AND pt.tender_type_id = u.tender_type_id
  UNION ALL
  SELECT g.site_id, g.bus_date, 0, k.name, k.sort_order,
         CASE k.name WHEN 'Expected' THEN coalesce(day.expected, 0) WHEN 'Actual' THEN coalesce(day.actual, 0)
                     WHEN 'Variance' THEN coalesce(stored.variance, 0) ELSE 0 END
  FROM grid g
  CROSS JOIN (VALUES ('Expected', 10), ('Actual', 90), ('Variance', 100), ('Information', 110)) k(name, sort_order)
  LEFT JOIN day ON day.site_id = g.site_id AND day.bus_date = g.bus_date
  LEFT JOIN stored ON stored.site_id = g.site_id AND stored.bus_date = g.bus_date
)
SELECT d.site_id, coalesce(s.display_name, s.name) AS site_name, d.bus_date, d.tender_type_id, d.name,
       CAST(round(d.v, 2) AS DECIMAL(38,2)) AS value, d.sort_order
FROM detail d LEFT JOIN site s ON s.site_id = d.site_id
UNION ALL
SELECT 0, 'Grand Total', NULL, tender_type_id, name, CAST(round(sum(v), 2) AS DECIMAL(38,2)), sort_order
FROM detail GROUP BY tender_type_id, name, sort_order
