-- Each pod's share of a site's monthly terminal sales beside the share twelve months earlier.
WITH s AS (
  SELECT DISTINCT id, site_id, calendar_date, pod, net_amount
  FROM sales_fact
  WHERE date_period_dim_id = 15 AND product_sale_type_id = 1
    AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
    AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
    AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> ''
),
p AS (SELECT site_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month, pod, sum(net_amount) AS net FROM s GROUP BY ALL),
sh AS (
  SELECT *, CASE WHEN sum(net) OVER (PARTITION BY site_id, month) = 0 THEN 0.0
                 ELSE 100.0 * CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY site_id, month) AS DOUBLE) END AS share
  FROM p
)
SELECT a.site_id, a.month, a.pod, CAST(a.net AS DECIMAL(38,4)) AS net, a.share, b.share AS prior_share,
       a.share - b.share AS shift
FROM sh a LEFT JOIN sh b ON b.site_id = a.site_id AND b.pod = a.pod AND b.month = a.month - INTERVAL 12 MONTH
