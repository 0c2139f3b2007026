WITH {clock}
SELECT DISTINCT u.user_id, u.reg_from FROM user_info u, clock
WHERE u.reg_from <> '' AND u.reg_time > as_of - 3600 AND u.reg_time < as_of
  AND u.user_id IN (SELECT user_id FROM memberships WHERE is_dummy = 0)
