-- Leave requests with the balance as of their first day, the roster week and the holidays observed.
WITH q AS (
  SELECT employee_id, home_site_id, unnest(leave_requests, recursive := true) FROM employee
), b AS (
  SELECT employee_id, unnest(leave_balances, recursive := true) FROM employee
), latest AS (
  SELECT q.request_id, b.balance_date, b.available AS stored_available,
         coalesce(setup, 0) + coalesce(accrued, 0) - coalesce(taken, 0) + coalesce(adjustments, 0) AS available
  FROM q JOIN b ON b.employee_id = q.employee_id AND b.leave_type_id = q.leave_type_id AND b.balance_date <= q.start_date
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY b.balance_date DESC, b.balance_id DESC) = 1
), week AS (
  SELECT q.request_id, w.roster_week_id, w.schedule_status_id
  FROM q JOIN roster_week w ON w.site_id = q.home_site_id AND NOT w.is_sandbox AND q.start_date BETWEEN w.start_date AND w.end_date
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY w.roster_week_id) = 1
), seen AS (
  SELECT q.request_id, count(DISTINCT h.r.holiday_date) AS n
  FROM q JOIN (SELECT employee_id, unnest(holiday_reviews) AS r FROM employee) h
    ON h.employee_id = q.employee_id AND h.r.is_observed AND h.r.holiday_date BETWEEN q.start_date AND q.end_date
  GROUP BY ALL
)
SELECT q.request_id, q.employee_id, q.leave_type_id, q.start_date, l.balance_date, l.available, l.stored_available,
       l.stored_available - l.available AS difference, w.roster_week_id, w.schedule_status_id,
       w.schedule_status_id = 5 AS is_closed, coalesce(s.n, 0) AS holidays_observed
FROM q LEFT JOIN latest l USING (request_id) LEFT JOIN week w USING (request_id) LEFT JOIN seen s USING (request_id)
