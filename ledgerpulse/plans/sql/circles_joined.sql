WITH {clock}
SELECT m.user_id, count(DISTINCT m.account_id) AS joined_quanzi
FROM memberships m JOIN circles c ON m.account_id = c.account_id, clock
WHERE m.is_dummy = 0 AND c.is_delete = 0 AND m.create_time > as_of - 3600 AND m.create_time < as_of
GROUP BY m.user_id
