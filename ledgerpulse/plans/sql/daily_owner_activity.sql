WITH {clock}, {days},
a AS (
  SELECT (create_time // 86400) * 86400 AS ds, create_user_id AS owner_id, count(DISTINCT account_id) AS created_quanzi
  FROM circles, bounds WHERE is_delete = 0 AND create_user_id IS NOT NULL AND create_time >= lo AND create_time < hi
  GROUP BY 1, 2),
b AS (
  SELECT (u.reg_time // 86400) * 86400 AS ds, m.invite_user_id AS owner_id, count(DISTINCT m.user_id) AS invited_users
  FROM memberships m JOIN user_info u ON m.user_id = u.user_id
  JOIN circles c ON c.create_user_id = m.invite_user_id AND c.create_time < u.reg_time, bounds
  WHERE m.is_dummy = 0 AND u.reg_time >= lo AND u.reg_time < hi
  GROUP BY 1, 2),
k AS (SELECT ds, owner_id FROM a UNION SELECT ds, owner_id FROM b)
SELECT CAST(epoch_ms(k.ds * 1000) AS DATE) AS day, k.owner_id,
       coalesce(created_quanzi, 0) AS created_quanzi, coalesce(invited_users, 0) AS invited_users
FROM k LEFT JOIN a ON a.ds = k.ds AND a.owner_id = k.owner_id LEFT JOIN b ON b.ds = k.ds AND b.owner_id = k.owner_id
