-- Polled endpoints missing from the registry.
WITH a AS (
  -- Each attempt once, with the values of its earliest-received copy.
  SELECT * FROM poll_attempts
  QUALIFY row_number() OVER (
    PARTITION BY attempt_id
    ORDER BY received_at, endpoint_id NULLS FIRST, run_date NULLS FIRST, polled_at NULLS FIRST,
             status_code NULLS FIRST, body NULLS FIRST, content_type NULLS FIRST,
             latency_ms NULLS FIRST) = 1)
SELECT endpoint_id, count(*) AS attempts, count(DISTINCT run_date) AS runs,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM a
WHERE endpoint_id NOT IN (SELECT endpoint_id FROM endpoints)
GROUP BY endpoint_id
