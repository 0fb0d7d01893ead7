-- Attempts delivered more than once.
SELECT attempt_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM poll_attempts
GROUP BY attempt_id
HAVING count(*) > 1
