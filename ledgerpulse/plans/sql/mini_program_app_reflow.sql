WITH {clock}, {hours},
regs AS (SELECT (u.reg_time // 3600) * 3600 AS hs, u.user_id, u.reg_time FROM user_info u, hbounds
         WHERE u.reg_from IN ('mini_program') AND u.reg_time >= lo AND u.reg_time < hi
           AND u.user_id IN (SELECT user_id FROM memberships WHERE is_dummy = 0)),
m AS (SELECT r.hs, count(DISTINCT r.user_id) AS registered,
             count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM app_sessions s WHERE s.user_id = r.user_id
                   AND s.device_id <> '' AND s.start_time >= r.reg_time) THEN r.user_id END) AS reflowed
      FROM regs r GROUP BY r.hs)
SELECT h.hs AS hour_start, coalesce(registered, 0) AS registered, coalesce(reflowed, 0) AS reflowed
FROM hours h LEFT JOIN m ON m.hs = h.hs
