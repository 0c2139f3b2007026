WITH {clock}
SELECT k.name, count(DISTINCT ch.charge_id) AS charge_num, count(DISTINCT ch.user_id) AS charge_users
FROM charges ch JOIN charge_categories k ON ch.cate_fid = k.id, clock
WHERE ch.add_time > as_of - 3600 AND ch.add_time < as_of
GROUP BY k.name
