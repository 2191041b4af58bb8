-- One row per id (latest loaded_at, then larger net), only rows passing the reference and date checks, with is_late.
WITH one AS (
  SELECT id, arg_max(f, (loaded_at, net_amount)) AS r FROM sales_fact f GROUP BY id
),
rows AS (SELECT unnest(r) FROM one)
SELECT r.*, coalesce(r.loaded_at > r.date_time + INTERVAL 1 DAY, false) AS is_late
FROM rows r
WHERE r.site_id IN (SELECT site_id FROM site)
  AND (r.product_id IS NULL OR r.product_id IN (SELECT product_id FROM menu_item))
  AND (r.tender_type_id IS NULL OR r.tender_type_id IN (SELECT id FROM tender_type))
  AND r.date_time IS NOT NULL
  AND abs(r.calendar_date - CAST(r.date_time AS DATE)) <= 1
