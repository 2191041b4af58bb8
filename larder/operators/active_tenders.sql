-- Tenders used in the period tender records plus the fixed rows of the tender grid.
SELECT DISTINCT tt.id AS tender_type_id, tt.name, 50 + tt.sort_order AS sort_order
FROM (SELECT unnest(tenders) AS t FROM op_period) p JOIN tender_type tt ON tt.id = p.t.tender_type_id
UNION ALL
SELECT 0, name, sort_order FROM (VALUES ('Expected', 10), ('Actual', 90), ('Variance', 100), ('Information', 110)) k(name, sort_order)
