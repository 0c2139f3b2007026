SELECT start_time - start_time % 3600 AS hour_start, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN device_id <> '' THEN user_id END) AS native_users
FROM app_sessions WHERE user_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1
