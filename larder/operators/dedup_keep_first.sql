-- Keep the lowest drawer tender id per drawer and tender type; records missing a key are kept.
SELECT drawer_tender_id, drawer_id, tender_type_id,
       drawer_id IS NULL OR tender_type_id IS NULL
         OR drawer_tender_id = min(drawer_tender_id) OVER (PARTITION BY drawer_id, tender_type_id) AS keep
FROM drawer_tender
