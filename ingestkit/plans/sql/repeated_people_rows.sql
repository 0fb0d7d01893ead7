-- (name, age) pairs entered more than once.
SELECT name, age, count(*) AS copies FROM people GROUP BY name, age HAVING count(*) > 1
