-- Per source and site: first and last date, days, items, rows and amount.
SELECT 'stock_balance' AS source, site_id, min(business_date) AS first_date, max(business_date) AS last_date,
       count(DISTINCT business_date) AS days, count(DISTINCT item_id) AS items, count(*) AS rows,
       CAST(sum(theo_consumed_qty) AS DECIMAL(38,4)) AS amount
FROM stock_balance GROUP BY site_id
UNION ALL
SELECT 'product_mix', site_id, min(calendar_date), max(calendar_date), count(DISTINCT calendar_date),
       count(DISTINCT product_id), count(*), CAST(sum(total_net_amt) AS DECIMAL(38,4))
FROM product_mix GROUP BY site_id
UNION ALL
SELECT 'sales_fact', site_id, min(calendar_date), max(calendar_date), count(DISTINCT calendar_date),
       0, count(*), CAST(sum(net_amount) AS DECIMAL(38,4))
FROM sales_fact GROUP BY site_id
