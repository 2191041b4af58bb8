-- Drawer tender business keys held by more than one record, with the lowest id and all ids.
SELECT drawer_id, tender_type_id, count(*) AS duplicate_count, min(drawer_tender_id) AS keep_id,
       string_agg(CAST(drawer_tender_id AS VARCHAR), ',' ORDER BY drawer_tender_id) AS all_ids
FROM drawer_tender
WHERE drawer_id IS NOT NULL AND tender_type_id IS NOT NULL
GROUP BY drawer_id, tender_type_id
HAVING count(*) > 1
