-- Runs per number of distinct attempts.
WITH a AS (
  -- Each attempt once, with the values of its earliest-received copy.
  SELECT * FROM poll_attempts
  QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY received_at, endpoint_id NULLS FIRST, run_date NULLS FIRST, polled_at NULLS FIRST,
             status_code NULLS FIRST, body NULLS FIRST, content_type NULLS FIRST,
             latency_ms NULLS FIRST) = 1),
r AS (SELECT endpoint_id, run_date, count(*) AS attempts FROM a GROUP BY endpoint_id, run_date)
SELECT attempts, count(*) AS runs FROM r GROUP BY attempts
