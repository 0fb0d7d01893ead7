-- Days an enabled endpoint, registered by then, had no attempt.
WITH span AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM poll_attempts),
     days AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d))
SELECT e.endpoint_id, days.day AS run_date
FROM endpoints e JOIN days ON CAST(e.added_at AS DATE) <= days.day
WHERE e.enabled
  AND NOT EXISTS (SELECT 1 FROM poll_attempts p WHERE p.endpoint_id = e.endpoint_id AND p.run_date = days.day)
