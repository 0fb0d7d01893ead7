-- Done flag and payload of every delivered attempt.
SELECT attempt_id, coalesce(status_code = 200, false) AS is_done,
       CASE WHEN status_code = 200 THEN body END AS payload
FROM poll_attempts
