SELECT ch.add_time - ch.add_time % 3600 AS hour_start, k.name,
       count(DISTINCT ch.charge_id) AS charge_num, count(DISTINCT ch.user_id) AS charge_users
FROM charges ch JOIN charge_categories k ON ch.cate_fid = k.id
WHERE ch.add_time IS NOT NULL
GROUP BY 1, 2
