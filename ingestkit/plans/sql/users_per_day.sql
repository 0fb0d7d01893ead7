-- Stored users per load day.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS users FROM stored_users GROUP BY 1
