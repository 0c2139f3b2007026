WITH {clock},
cohort AS (
  SELECT u.user_id, u.reg_from, (u.reg_time // 86400 + 3) // 7 AS wk
  FROM user_info u
  WHERE u.reg_time IS NOT NULL
    AND u.user_id IN (SELECT user_id FROM memberships WHERE is_dummy = 0)),
active AS (
  SELECT DISTINCT user_id, (add_time // 86400 + 3) // 7 AS wk
  FROM charges WHERE is_delete = 0 AND add_time IS NOT NULL)
SELECT CAST(epoch_ms((c.wk * 7 - 3) * 86400000) AS DATE) AS reg_week, c.reg_from,
       count(DISTINCT c.user_id) AS new_members,
       CASE WHEN c.wk + 1 < any_value((as_of // 86400 + 3) // 7) THEN count(DISTINCT CASE WHEN a.wk = c.wk + 1 THEN c.user_id END) END AS week1_active,
       CASE WHEN c.wk + 2 < any_value((as_of // 86400 + 3) // 7) THEN count(DISTINCT CASE WHEN a.wk = c.wk + 2 THEN c.user_id END) END AS week2_active,
       CASE WHEN c.wk + 3 < any_value((as_of // 86400 + 3) // 7) THEN count(DISTINCT CASE WHEN a.wk = c.wk + 3 THEN c.user_id END) END AS week3_active,
       CASE WHEN c.wk + 4 < any_value((as_of // 86400 + 3) // 7) THEN count(DISTINCT CASE WHEN a.wk = c.wk + 4 THEN c.user_id END) END AS week4_active
FROM cohort c CROSS JOIN clock
LEFT JOIN active a ON a.user_id = c.user_id AND a.wk BETWEEN c.wk + 1 AND c.wk + 4
GROUP BY c.wk, c.reg_from
