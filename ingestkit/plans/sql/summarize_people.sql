-- Row count and mean of the non-NULL ages.
SELECT count(*) AS total_records, CAST(avg(age) AS DOUBLE) AS average_age FROM people
