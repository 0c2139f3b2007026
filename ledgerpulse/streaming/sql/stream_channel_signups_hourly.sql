SELECT reg_time - reg_time % 3600 AS hour_start, reg_from, count(DISTINCT user_id) AS new_users
FROM user_info WHERE reg_time IS NOT NULL
GROUP BY 1, 2
