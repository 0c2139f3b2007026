WITH s1 AS (SELECT reg_from, user_id, min(reg_time) AS t1 FROM user_info WHERE reg_time IS NOT NULL GROUP BY ALL),
s2 AS (SELECT s1.*, (SELECT min(create_time) FROM memberships m
                     WHERE m.user_id = s1.user_id AND is_dummy = 0 AND create_time >= t1) AS t2 FROM s1),
s3 AS (SELECT s2.*, (SELECT min(add_time) FROM charges c
                     WHERE c.user_id = s2.user_id AND is_delete = 0 AND add_time >= t2) AS t3 FROM s2),
firsts AS (SELECT * FROM memberships WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)),
s4 AS (SELECT s3.*, (SELECT min(create_time) FROM firsts f
                     WHERE f.invite_user_id = s3.user_id AND f.user_id <> s3.user_id AND is_dummy = 0
                       AND s3.user_id <> 0 AND create_time >= t3) AS t4 FROM s3)
SELECT reg_from, 1 AS step, count(*) AS users, NULL::DOUBLE AS median_wait FROM s4 GROUP BY reg_from
UNION ALL SELECT reg_from, 2, count(t2), median(t2 - t1) FROM s4 GROUP BY reg_from
UNION ALL SELECT reg_from, 3, count(t3), median(t3 - t2) FROM s4 GROUP BY reg_from
UNION ALL SELECT reg_from, 4, count(t4), median(t4 - t3) FROM s4 GROUP BY reg_from
