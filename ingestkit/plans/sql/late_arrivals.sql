-- Deliveries more than an hour after the attempt, duplicates collapsed.
SELECT DISTINCT attempt_id, received_at, endpoint_id, run_date, polled_at,
       (epoch_us(received_at) - epoch_us(polled_at)) / 1e6 AS delay_seconds
FROM poll_attempts
WHERE received_at > polled_at + INTERVAL 3600 SECOND
