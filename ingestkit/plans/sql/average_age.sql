-- Mean of the non-NULL ages.
SELECT CAST(avg(age) AS DOUBLE) AS average_age FROM people
