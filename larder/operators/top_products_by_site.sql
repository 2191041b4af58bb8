-- The ten best-selling products per site by net sales, with their share of the site's sales.
WITH per AS (
  SELECT site_id, product_id, sum(sales_net_amt) AS net, sum(sales_qty) AS qty FROM product_mix GROUP BY ALL
), r AS (
  SELECT *, sum(net) OVER (PARTITION BY site_id) AS site_net,
         row_number() OVER (PARTITION BY site_id ORDER BY net DESC, product_id) AS rank
  FROM per
)
SELECT r.site_id, r.rank, r.product_id, m.name, r.net, r.qty,
       CASE WHEN coalesce(site_net, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(net AS DOUBLE) / CAST(site_net AS DOUBLE) END AS share
FROM r LEFT JOIN menu_item m ON m.product_id = r.product_id
WHERE rank <= 10
