SELECT DISTINCT user_id FROM app_sessions WHERE device_id <> ''
