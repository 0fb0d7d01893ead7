-- Rows and mean age per exact name.
SELECT name, count(*) AS people, CAST(avg(age) AS DOUBLE) AS average_age FROM people GROUP BY name
