WITH {clock}, {hours},
u AS (SELECT (reg_time // 3600) * 3600 AS hs, count(DISTINCT user_id) AS n FROM user_info, hbounds
      WHERE reg_time >= lo AND reg_time < hi GROUP BY 1),
c AS (SELECT (create_time // 3600) * 3600 AS hs, count(DISTINCT account_id) AS n FROM circles, hbounds
      WHERE create_time >= lo AND create_time < hi GROUP BY 1),
m AS (SELECT (create_time // 3600) * 3600 AS hs, count(DISTINCT id) AS n FROM memberships, hbounds
      WHERE is_dummy = 0 AND create_time >= lo AND create_time < hi GROUP BY 1),
x AS (SELECT (add_time // 3600) * 3600 AS hs, count(DISTINCT charge_id) AS n FROM charges, hbounds
      WHERE add_time >= lo AND add_time < hi GROUP BY 1),
s AS (SELECT (start_time // 3600) * 3600 AS hs, count(DISTINCT user_id) AS n FROM app_sessions, hbounds
      WHERE device_id <> '' AND start_time >= lo AND start_time < hi GROUP BY 1)
SELECT h.hs AS hour_start, coalesce(u.n, 0) AS new_users, coalesce(c.n, 0) AS new_circles,
       coalesce(m.n, 0) AS new_memberships, coalesce(x.n, 0) AS charges_added, coalesce(s.n, 0) AS native_users
FROM hours h LEFT JOIN u ON u.hs = h.hs LEFT JOIN c ON c.hs = h.hs LEFT JOIN m ON m.hs = h.hs
LEFT JOIN x ON x.hs = h.hs LEFT JOIN s ON s.hs = h.hs
