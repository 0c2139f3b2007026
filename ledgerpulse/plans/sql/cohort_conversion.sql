WITH {clock},
cohort AS (
  SELECT DISTINCT u.user_id, u.reg_from FROM user_info u, clock
  WHERE u.reg_from <> '' AND u.reg_time > as_of - 3600 AND u.reg_time < as_of
    AND u.user_id IN (SELECT user_id FROM memberships WHERE is_dummy = 0)),
app AS (SELECT DISTINCT user_id FROM app_sessions WHERE device_id <> '')
SELECT c.reg_from, count(DISTINCT c.user_id) AS chanel_users, count(DISTINCT a.user_id) AS sess_users
FROM cohort c LEFT JOIN app a ON c.user_id = a.user_id
GROUP BY c.reg_from
