-- Net product mix per site and day against terminal cash sales, with variance and a grand total.
WITH m AS (
  SELECT site_id, calendar_date, sum(sales_net_amt) AS sold, sum(promo_net_amt) AS promo,
         sum(discount_net_amt) AS discount, sum(crew_net_amt) AS emp_meals, sum(manager_net_amt) AS mgr_meals,
         sum(waste_net_amt) AS waste
  FROM product_mix GROUP BY ALL
), c AS (
  SELECT site_id, calendar_date, sum(net_amount) AS cash_total
  FROM (SELECT DISTINCT id, site_id, calendar_date, net_amount FROM sales_fact
        WHERE date_period_dim_id = 15 AND product_sale_type_id = 1 AND fact_type_id = 2
          AND product_id IS NULL AND tender_type_id IS NULL AND operation_id IS NULL
          AND operation_kind_id IS NULL AND cash_drawer_id IS NULL AND sale_type_id IS NULL
          AND coalesce(pos_id, 0) <> 0 AND pod IS NOT NULL AND pod <> '')
  GROUP BY ALL
), d AS (
  SELECT m.*, sold + promo + discount + emp_meals + mgr_meals + waste AS total,
         coalesce(c.cash_total, 0) AS cash_total
  FROM m LEFT JOIN c ON c.site_id = m.site_id AND c.calendar_date = m.calendar_date
)
SELECT d.site_id, coalesce(s.name, s.display_name) AS site_name, d.calendar_date,
       round(sold, 2) AS sold, round(promo, 2) AS promo, round(discount, 2) AS discount,
       round(emp_meals, 2) AS emp_meals, round(mgr_meals, 2) AS mgr_meals, round(waste, 2) AS waste,
       round(total, 2) AS total, round(cash_total, 2) AS cash_total, round(total - cash_total, 2) AS variance,
       0 AS sort_order
FROM d LEFT JOIN site s ON s.site_id = d.site_id
UNION ALL
SELECT 0, 'Total', NULL, round(sum(sold), 2), round(sum(promo), 2), round(sum(discount), 2),
       round(sum(emp_meals), 2), round(sum(mgr_meals), 2), round(sum(waste), 2), round(sum(total), 2),
       round(sum(cash_total), 2), round(sum(total - cash_total), 2), 999999
FROM d HAVING count(*) > 0
