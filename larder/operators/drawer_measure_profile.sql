-- Per period and drawer measure: total, average, minimum, maximum, drawers and populated drawers.
WITH l AS (
  UNPIVOT (SELECT period_id, drawer_id, promo_amount, discount_amount, crew_meals_amount, manager_meals_amount,
                  reduction_before_total, reduction_after_total, non_product_sales, gift_coupon_sales FROM cash_drawer)
  ON promo_amount, discount_amount, crew_meals_amount, manager_meals_amount, reduction_before_total,
     reduction_after_total, non_product_sales, gift_coupon_sales
  INTO NAME measure VALUE v
)
SELECT period_id, measure, sum(v) AS total, avg(CAST(coalesce(v, 0) AS DOUBLE)) AS average, min(v) AS minimum,
       max(v) AS maximum, count(*) AS drawers, count(*) FILTER (WHERE v > 0) AS populated
FROM l GROUP BY period_id, measure
