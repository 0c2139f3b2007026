WITH fm AS (SELECT DISTINCT user_id, account_id FROM memberships
            WHERE is_dummy = 0 AND id IN (SELECT min(id) FROM memberships GROUP BY user_id)),
cr AS (SELECT DISTINCT f.user_id, c.create_user_id AS creator_id FROM fm f JOIN circles c ON f.account_id = c.account_id
       WHERE c.create_user_id IS NOT NULL),
t1 AS (SELECT user_id, creator_id FROM cr WHERE user_id = creator_id),
t2 AS (SELECT user_id, creator_id FROM cr WHERE user_id <> creator_id AND creator_id IN (SELECT user_id FROM t1)),
t3 AS (SELECT user_id, creator_id FROM cr WHERE user_id <> creator_id AND creator_id IN (SELECT user_id FROM t2))
SELECT user_id, CAST(min(tier) AS INTEGER) AS tier, min(creator_id) AS creator_id FROM (
  SELECT user_id, 1 AS tier, creator_id FROM t1 UNION ALL SELECT user_id, 2, creator_id FROM t2
  UNION ALL SELECT user_id, 3, creator_id FROM t3)
GROUP BY user_id
