-- The summary inside a completed-status envelope.
SELECT 'completed' AS status,
       struct_pack(total_records := count(*), average_age := CAST(avg(age) AS DOUBLE)) AS input
FROM people
