SELECT user_id, min(start_time) AS first_native_time, count(DISTINCT session_id) AS native_sessions
FROM app_sessions WHERE user_id IS NOT NULL AND device_id <> ''
GROUP BY 1
