-- Per site and day: terminal rows, (timestamp, terminal) pairs that repeat, rows in them and the excess.
WITH k AS (
  SELECT site_id, calendar_date, date_time, pos_id, count(*) AS n
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
  GROUP BY ALL
)
SELECT site_id, calendar_date, sum(n) AS rows,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) - count(*) FILTER (WHERE n > 1) AS excess_rows
FROM k GROUP BY site_id, calendar_date
