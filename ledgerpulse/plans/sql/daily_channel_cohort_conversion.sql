WITH {clock}, {days},
cohort AS (
  SELECT DISTINCT (u.reg_time // 86400) * 86400 AS ds, u.user_id, u.reg_from FROM user_info u, bounds
  WHERE u.reg_from <> '' AND u.reg_time >= lo AND u.reg_time < hi
    AND u.user_id IN (SELECT user_id FROM memberships WHERE is_dummy = 0)),
app AS (SELECT DISTINCT user_id FROM app_sessions WHERE device_id <> '')
SELECT CAST(epoch_ms(c.ds * 1000) AS DATE) AS day, c.reg_from,
       count(DISTINCT c.user_id) AS chanel_users, count(DISTINCT a.user_id) AS sess_users,
       count(DISTINCT a.user_id) / count(DISTINCT c.user_id) AS conversion_rate
FROM cohort c LEFT JOIN app a ON c.user_id = a.user_id
GROUP BY c.ds, c.reg_from
