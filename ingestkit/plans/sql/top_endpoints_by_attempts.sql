-- The ten endpoints with the most distinct attempts.
WITH a AS (
  -- Each attempt once, with the values of its earliest-received copy.
  SELECT * FROM poll_attempts
  QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY received_at, endpoint_id NULLS FIRST, run_date NULLS FIRST, polled_at NULLS FIRST,
             status_code NULLS FIRST, body NULLS FIRST, content_type NULLS FIRST,
             latency_ms NULLS FIRST) = 1),
e AS (SELECT endpoint_id, count(*) AS attempts FROM a GROUP BY endpoint_id)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, endpoint_id) AS INTEGER) AS rank, endpoint_id, attempts
FROM e
QUALIFY rank <= 10
