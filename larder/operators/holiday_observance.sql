-- Employees' holiday reviews with the week's review and the holiday, originals and Monday substitutes apart.
SELECT r.review_id, w.site_id, e.employee_id, e.name AS employee_name, r.week_end_date, p.name AS holiday_name,
       p.holiday_date, p.is_mondayisable,
       CASE WHEN coalesce(p.mondayised_from_id, 0) = 0 THEN 'Original' ELSE 'Mondayized' END AS holiday_type,
       CASE WHEN coalesce(p.mondayised_from_id, 0) = 0 THEN p.holiday_date ELSE o.holiday_date END AS original_date,
       r.holiday_date AS review_date, r.is_observed, r.is_entitled_by_system, r.is_entitled_by_override,
       w.h.is_complete AS week_review_complete
FROM (SELECT employee_id, name, unnest(holiday_reviews) AS r FROM employee) e
JOIN (SELECT site_id, unnest(holidays) AS h FROM roster_week WHERE NOT is_sandbox) w ON w.h.week_review_id = e.r.week_review_id
JOIN public_holiday p ON p.holiday_id = w.h.holiday_id
LEFT JOIN public_holiday o ON o.holiday_id = p.mondayised_from_id
WHERE e.r.week_end_date IS NOT NULL
