-- Polling summary per endpoint and run date.
WITH a AS (
  -- Each attempt once, with the values of its earliest-received copy.
  SELECT * FROM poll_attempts
  QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY received_at, endpoint_id NULLS FIRST, run_date NULLS FIRST, polled_at NULLS FIRST,
             status_code NULLS FIRST, body NULLS FIRST, content_type NULLS FIRST,
             latency_ms NULLS FIRST) = 1)
SELECT endpoint_id, run_date, count(*) AS attempts,
       count(*) FILTER (WHERE status_code = 200) AS ok_attempts,
       count(*) FILTER (WHERE status_code IS NULL) AS failed_connections,
       min(polled_at) AS first_polled_at,
       (epoch_us(min(polled_at) FILTER (WHERE status_code = 200)) - epoch_us(min(polled_at))) / 1e6
         AS seconds_to_first_200
FROM a GROUP BY endpoint_id, run_date
