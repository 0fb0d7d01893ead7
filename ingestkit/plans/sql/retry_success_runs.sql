-- Runs ready in time after at least one earlier failed attempt.
WITH a AS (
  -- Each attempt once, with the values of its earliest-received copy.
  SELECT * FROM poll_attempts
  QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY received_at, endpoint_id NULLS FIRST, run_date NULLS FIRST, polled_at NULLS FIRST,
             status_code NULLS FIRST, body NULLS FIRST, content_type NULLS FIRST,
             latency_ms NULLS FIRST) = 1),
runs AS (
  SELECT endpoint_id, run_date, min(polled_at) AS first_polled_at,
         min(polled_at) FILTER (WHERE status_code = 200) AS ok_at
  FROM a GROUP BY endpoint_id, run_date),
ready AS (SELECT * FROM runs WHERE ok_at <= first_polled_at + INTERVAL 3000 SECOND)
SELECT r.endpoint_id, r.run_date, count(*) AS failed_before,
       (epoch_us(r.ok_at) - epoch_us(r.first_polled_at)) / 1e6 AS seconds_to_ready
FROM ready r JOIN a f
  ON f.endpoint_id = r.endpoint_id AND f.run_date = r.run_date AND f.polled_at < r.ok_at
 AND f.status_code IS DISTINCT FROM 200
GROUP BY r.endpoint_id, r.run_date, r.ok_at, r.first_polled_at
