-- The calendar with a Monday for each movable weekend holiday that has none yet.
WITH due AS (
  SELECT h.*, row_number() OVER (ORDER BY holiday_id) AS n
  FROM public_holiday h
  WHERE coalesce(mondayised_from_id, 0) = 0 AND is_mondayisable AND isodow(holiday_date) >= 6
    AND NOT EXISTS (SELECT 1 FROM public_holiday s WHERE s.mondayised_from_id = h.holiday_id)
)
SELECT holiday_id, name, holiday_date, country_code, is_mondayisable, mondayised_from_id, false AS is_new FROM public_holiday
UNION ALL
SELECT n + (SELECT greatest(max(holiday_id), max(mondayised_from_id)) FROM public_holiday), name,
       CAST(holiday_date + CAST(8 - isodow(holiday_date) AS INTEGER) AS DATE), country_code, false, holiday_id, true
FROM due
