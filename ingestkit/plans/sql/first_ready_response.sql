-- Each run's earliest 200 if within 3000 s of its first attempt.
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
         arg_min(struct_pack(attempt_id := attempt_id, polled_at := polled_at, body := body),
                 (polled_at, attempt_id)) FILTER (WHERE status_code = 200) AS ok
  FROM a GROUP BY endpoint_id, run_date)
SELECT endpoint_id, run_date, first_polled_at,
       coalesce(ok.polled_at <= first_polled_at + INTERVAL 3000 SECOND, false) AS is_ready,
       CASE WHEN ok.polled_at <= first_polled_at + INTERVAL 3000 SECOND THEN ok.attempt_id END AS attempt_id,
       CASE WHEN ok.polled_at <= first_polled_at + INTERVAL 3000 SECOND THEN ok.polled_at END AS polled_at,
       CASE WHEN ok.polled_at <= first_polled_at + INTERVAL 3000 SECOND THEN ok.body END AS body
FROM runs
