-- Every people row.
SELECT count(*) AS total_records FROM people
