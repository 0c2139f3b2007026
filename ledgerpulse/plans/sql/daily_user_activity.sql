WITH {clock}, {days},
fm AS (SELECT * FROM memberships WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)),
a AS (
  SELECT (c.create_time // 86400) * 86400 AS ds, m.user_id, count(DISTINCT m.account_id) AS created_quanzi
  FROM memberships m JOIN circles c ON m.account_id = c.account_id, bounds
  WHERE m.user_id = m.invite_user_id AND m.invite_user_id <> 0 AND c.is_delete = 0
    AND c.create_time >= lo AND c.create_time < hi GROUP BY 1, 2),
b AS (
  SELECT (m.create_time // 86400) * 86400 AS ds, m.user_id, count(DISTINCT m.account_id) AS joined_quanzi
  FROM memberships m JOIN circles c ON m.account_id = c.account_id, bounds
  WHERE m.is_dummy = 0 AND c.is_delete = 0 AND m.create_time >= lo AND m.create_time < hi GROUP BY 1, 2),
c3 AS (
  SELECT (charge_time // 86400) * 86400 AS ds, user_id, count(DISTINCT charge_id) AS charge_num
  FROM charges, bounds WHERE is_delete = 0 AND charge_time >= lo AND charge_time < hi GROUP BY 1, 2),
d4 AS (
  SELECT (u.reg_time // 86400) * 86400 AS ds, f.invite_user_id AS user_id, count(DISTINCT f.user_id) AS invited_users
  FROM fm f JOIN user_info u ON f.user_id = u.user_id, bounds
  WHERE f.invite_user_id <> 0 AND f.invite_user_id <> f.user_id AND u.reg_time >= lo AND u.reg_time < hi
  GROUP BY 1, 2),
k AS (SELECT ds, user_id FROM a UNION SELECT ds, user_id FROM b UNION SELECT ds, user_id FROM c3
      UNION SELECT ds, user_id FROM d4)
SELECT CAST(epoch_ms(k.ds * 1000) AS DATE) AS day, k.user_id,
       coalesce(a.created_quanzi, 0) AS created_quanzi, coalesce(b.joined_quanzi, 0) AS joined_quanzi,
       coalesce(c3.charge_num, 0) AS charge_num, coalesce(d4.invited_users, 0) AS invited_users
FROM k LEFT JOIN a ON a.ds = k.ds AND a.user_id = k.user_id
LEFT JOIN b ON b.ds = k.ds AND b.user_id = k.user_id
LEFT JOIN c3 ON c3.ds = k.ds AND c3.user_id = k.user_id
LEFT JOIN d4 ON d4.ds = k.ds AND d4.user_id = k.user_id
