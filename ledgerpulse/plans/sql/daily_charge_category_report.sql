WITH {clock}, {days},
names AS (SELECT DISTINCT name FROM charge_categories WHERE id IN (SELECT cate_fid FROM charges)),
m AS (
  SELECT (ch.add_time // 86400) * 86400 AS ds, k.name,
         count(DISTINCT ch.charge_id) AS charge_num, count(DISTINCT ch.user_id) AS charge_users
  FROM charges ch JOIN charge_categories k ON ch.cate_fid = k.id, bounds
  WHERE ch.add_time >= lo AND ch.add_time < hi
  GROUP BY 1, 2)
SELECT CAST(epoch_ms(d.ds * 1000) AS DATE) AS day, n.name,
       coalesce(charge_num, 0) AS charge_num, coalesce(charge_users, 0) AS charge_users
FROM days d CROSS JOIN names n LEFT JOIN m ON m.ds = d.ds AND m.name = n.name
