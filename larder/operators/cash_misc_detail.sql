-- Per drawer cash variance and miscellaneous takings, a system adjustment row and a total per period.
WITH term AS (
  SELECT period_id, t.pos_id AS pos_id, max(t.pod) AS pod
  FROM (SELECT period_id, unnest(terminals) AS t FROM op_period) GROUP BY ALL
), tend AS (
  SELECT dt.drawer_id,
         coalesce(sum(dt.refund_amount) FILTER (WHERE tt.is_cash), 0) AS cash_refund,
         coalesce(sum(dt.refund_amount) FILTER (WHERE tt.tender_code IN (10, 13, 16, 19, 21)), 0) AS eftpos_refund,
         coalesce(sum(dt.counted_amount) FILTER (WHERE tt.tender_code = 9), 0) AS offline_eftpos,
         coalesce(sum(dt.counted_amount) FILTER (WHERE tt.tender_code = 22), 0) AS petty_cash,
         coalesce(sum(dt.expected_amount - coalesce(dt.counted_amount, 0)) FILTER (WHERE tt.is_cash), 0) AS cash_var,
         coalesce(sum(dt.expected_amount - coalesce(dt.counted_amount, 0)), 0) AS all_var
  FROM drawer_tender dt LEFT JOIN tender_type tt ON tt.id = dt.tender_type_id GROUP BY dt.drawer_id
), rows AS (
  SELECT cd.period_id, cd.drawer_id, cd.pos_id,
         CASE WHEN term.pod IS NULL OR term.pod = 'SYS' THEN 'System' ELSE term.pod END AS pod,
         cd.final_gt - cd.initial_gt AS difference,
         coalesce(CASE WHEN term.pod = 'SYS' THEN tend.all_var ELSE tend.cash_var END, 0) AS variance,
         coalesce(op.total_variance, 0) AS period_variance,
         cd.promo_amount AS promo, cd.discount_amount AS discounts, cd.crew_meals_amount AS employee_meals,
         cd.manager_meals_amount AS manager_meals, cd.reduction_before_total, cd.reduction_after_total,
         coalesce(tend.offline_eftpos, 0) AS offline_eftpos, coalesce(tend.petty_cash, 0) AS petty_cash,
         coalesce(tend.cash_refund, 0) AS cash_refund, coalesce(tend.eftpos_refund, 0) AS eftpos_refund
  FROM cash_drawer cd
  LEFT JOIN term ON term.period_id = cd.period_id AND term.pos_id = cd.pos_id
  LEFT JOIN tend ON tend.drawer_id = cd.drawer_id
  LEFT JOIN op_period op ON op.period_id = cd.period_id
), per AS (
  SELECT period_id, max(period_variance) AS pv, sum(variance) AS dv, sum(difference) AS difference,
         sum(promo) AS promo, sum(discounts) AS discounts, sum(employee_meals) AS employee_meals,
         sum(manager_meals) AS manager_meals, sum(reduction_before_total) AS reduction_before_total,
         sum(reduction_after_total) AS reduction_after_total, sum(offline_eftpos) AS offline_eftpos,
         sum(petty_cash) AS petty_cash, sum(cash_refund) AS cash_refund, sum(eftpos_refund) AS eftpos_refund
  FROM rows GROUP BY period_id
)
SELECT period_id, drawer_id, pos_id, pod, difference, variance, promo, discounts, employee_meals, manager_meals,
       reduction_before_total, reduction_after_total, offline_eftpos, petty_cash, cash_refund, eftpos_refund
FROM rows
UNION ALL
SELECT period_id, NULL, NULL, 'System Variance Adj.', 0, pv - dv, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
FROM per WHERE abs(pv - dv) > 0.01
UNION ALL
SELECT period_id, NULL, NULL, 'Total', difference, pv, promo, discounts, employee_meals, manager_meals,
       reduction_before_total, reduction_after_total, offline_eftpos, petty_cash, cash_refund, eftpos_refund
FROM per
