-- Runs whose earliest 200 came more than 3000 s after their first attempt.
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
         arg_min(struct_pack(attempt_id := attempt_id, polled_at := polled_at),
                 (polled_at, attempt_id)) FILTER (WHERE status_code = 200) AS ok
  FROM a GROUP BY endpoint_id, run_date)
SELECT endpoint_id, run_date, first_polled_at, ok.attempt_id AS attempt_id, ok.polled_at AS polled_at,
       (epoch_us(ok.polled_at) - epoch_us(first_polled_at)) / 1e6 AS seconds_after_first
FROM runs
WHERE ok.polled_at > first_polled_at + INTERVAL 3000 SECOND
