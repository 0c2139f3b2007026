SELECT 'user_info' AS table_name, 'reg_time' AS column_name, count(reg_time) AS total_rows,
       count(CASE WHEN reg_time % 3600 = 0 THEN 1 END) AS boundary_rows FROM user_info
UNION ALL SELECT 'circles', 'create_time', count(create_time), count(CASE WHEN create_time % 3600 = 0 THEN 1 END) FROM circles
UNION ALL SELECT 'memberships', 'create_time', count(create_time), count(CASE WHEN create_time % 3600 = 0 THEN 1 END) FROM memberships
UNION ALL SELECT 'charges', 'charge_time', count(charge_time), count(CASE WHEN charge_time % 3600 = 0 THEN 1 END) FROM charges
UNION ALL SELECT 'charges', 'add_time', count(add_time), count(CASE WHEN add_time % 3600 = 0 THEN 1 END) FROM charges
