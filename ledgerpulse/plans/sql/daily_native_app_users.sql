WITH {clock}, {days},
m AS (
  SELECT (start_time // 86400) * 86400 AS ds,
         count(DISTINCT CASE WHEN device_id <> '' THEN user_id END) AS native_users,
         count(DISTINCT user_id) AS session_users,
         count(DISTINCT CASE WHEN device_id <> '' THEN session_id END) AS native_sessions
  FROM app_sessions, bounds WHERE start_time >= lo AND start_time < hi
  GROUP BY 1)
SELECT CAST(epoch_ms(d.ds * 1000) AS DATE) AS day, coalesce(native_users, 0) AS native_users,
       coalesce(session_users, 0) AS session_users, coalesce(native_sessions, 0) AS native_sessions
FROM days d LEFT JOIN m ON m.ds = d.ds
