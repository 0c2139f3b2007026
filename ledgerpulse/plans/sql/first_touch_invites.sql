WITH {clock},
fm AS (SELECT * FROM memberships WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id))
SELECT f.invite_user_id, u.reg_from, count(DISTINCT f.user_id) AS invited_users
FROM fm f JOIN user_info u ON f.user_id = u.user_id, clock
WHERE f.invite_user_id <> f.user_id AND f.invite_user_id <> 0
  AND u.reg_time > as_of - 3600 AND u.reg_time < as_of
GROUP BY f.invite_user_id, u.reg_from
