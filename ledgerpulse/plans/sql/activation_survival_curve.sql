WITH span AS (SELECT min(add_time) AS start_time, max(add_time) AS as_of FROM charges),
users AS (
  SELECT reg_from, user_id, min(reg_time) AS r FROM user_info, span
  WHERE reg_time >= start_time AND reg_time < as_of GROUP BY ALL),
lives AS (
  SELECT u.reg_from, u.user_id, (any_value(as_of) - r) // 86400 AS watched,
         (min(add_time) FILTER (WHERE is_delete = 0 AND add_time >= r AND add_time < as_of) - r) // 86400 AS active_on
  FROM users u CROSS JOIN span LEFT JOIN charges c ON c.user_id = u.user_id GROUP BY u.reg_from, u.user_id, r),
days AS (
  SELECT reg_from, d::INT AS day_number, count(*) AS at_risk, count(*) FILTER (WHERE active_on = d) AS activated
  FROM lives, (SELECT unnest(range((SELECT max(watched) FROM lives))) AS d)
  WHERE d < watched AND (active_on IS NULL OR active_on >= d) GROUP BY ALL)
SELECT *, product(1 - activated / at_risk) OVER (PARTITION BY reg_from ORDER BY day_number) AS inactive_share
FROM days
