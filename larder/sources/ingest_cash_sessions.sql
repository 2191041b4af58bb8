-- Period tender elements flattened, keeping only known tender types.
SELECT period_id, site_id, bus_date, t.tender_type_id, t.expected_amount, t.counted_amount, t.transaction_count
FROM (SELECT period_id, site_id, bus_date, unnest(tenders) AS t FROM op_period)
WHERE t.tender_type_id IN (SELECT id FROM tender_type)
