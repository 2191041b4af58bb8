-- Per site, the stock items of its concept: configured, active, wasteable, priced and with a carton size.
SELECT s.site_id,
       count(i.item_id) AS items,
       count(*) FILTER (WHERE i.is_active) AS active,
       count(*) FILTER (WHERE i.is_wasteable) AS wasteable,
       count(*) FILTER (WHERE i.is_active AND i.is_wasteable) AS active_wasteable,
       count(*) FILTER (WHERE len(i.prices) > 0) AS priced,
       count(*) FILTER (WHERE i.is_active AND i.is_wasteable AND coalesce(i.units_in_carton, 0) > 0) AS carton_ok
FROM site s LEFT JOIN stock_item i ON i.concept_id = s.concept_id
GROUP BY s.site_id
