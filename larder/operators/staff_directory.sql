-- Every employment with a person.
SELECT employee_id, person_id, name, is_active, is_manager, home_site_id
FROM employee WHERE person_id IS NOT NULL
