WITH s AS (SELECT DISTINCT reg_time - reg_time % 3600 AS hour_start, reg_from, user_id FROM user_info
           WHERE reg_time IS NOT NULL AND reg_from <> ''),
app AS (SELECT DISTINCT user_id FROM app_sessions WHERE device_id <> '' AND user_id IS NOT NULL)
SELECT s.hour_start, s.reg_from, count(*) AS registered, count(app.user_id) AS converted
FROM s LEFT JOIN app ON s.user_id = app.user_id
GROUP BY 1, 2
