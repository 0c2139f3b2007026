WITH {clock}, {days},
m AS (
  SELECT (c.create_time // 86400) * 86400 AS ds, c.cate_class_id,
         count(DISTINCT c.account_id) AS quanzi_num, count(DISTINCT c.create_user_id) AS quanzhu_num,
         count(DISTINCT r.user_id) AS quanzi_users
  FROM circles c JOIN memberships r ON c.account_id = r.account_id, bounds
  WHERE r.is_dummy = 0 AND c.create_time >= lo AND c.create_time < hi
  GROUP BY 1, 2)
SELECT CAST(epoch_ms(d.ds * 1000) AS DATE) AS day, k.id AS class_id, k.name AS class_name,
       coalesce(quanzi_num, 0) AS quanzi_num, coalesce(quanzhu_num, 0) AS quanzhu_num,
       coalesce(quanzi_users, 0) AS quanzi_users
FROM days d CROSS JOIN circle_classes k LEFT JOIN m ON m.ds = d.ds AND m.cate_class_id = k.id
