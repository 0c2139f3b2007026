WITH {clock}
SELECT m.user_id, count(DISTINCT m.account_id) AS created_quanzi
FROM memberships m JOIN circles c ON m.account_id = c.account_id, clock
WHERE m.user_id = m.invite_user_id AND m.invite_user_id <> 0 AND c.is_delete = 0
  AND c.create_time > as_of - 3600 AND c.create_time < as_of
GROUP BY m.user_id
