-- Expected minus counted for every drawer tender, with per-terminal totals and tender counts.
SELECT dt.drawer_tender_id, cd.period_id, cd.pos_id, tt.tender_code, tt.name, dt.expected_amount, dt.counted_amount,
       dt.expected_amount - dt.counted_amount AS variance,
       sum(dt.expected_amount - dt.counted_amount) OVER (PARTITION BY cd.period_id, cd.pos_id) AS terminal_variance,
       count(*) OVER (PARTITION BY cd.period_id, cd.pos_id) AS tender_count
FROM drawer_tender dt
LEFT JOIN cash_drawer cd ON cd.drawer_id = dt.drawer_id
LEFT JOIN tender_type tt ON tt.id = dt.tender_type_id
