-- Report favourites by person: the employee's person where one is missing, the lowest id of repeats.
WITH f AS (
  SELECT f.favourite_id, f.report_id, coalesce(nullif(f.person_id, 0), nullif(own, 0)) AS person_id, employee_id
  FROM (SELECT employee_id, person_id AS own, unnest(favourites) AS f FROM employee)
)
SELECT favourite_id, report_id, person_id, employee_id, person_id IS NOT NULL AS resolved FROM f
QUALIFY person_id IS NULL OR row_number() OVER (PARTITION BY report_id, person_id ORDER BY favourite_id) = 1
