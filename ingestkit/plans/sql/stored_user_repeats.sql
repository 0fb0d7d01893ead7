-- Persons stored under more than one id.
SELECT firstname, lastname, email, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM stored_users GROUP BY firstname, lastname, email HAVING count(*) > 1
