WITH {clock}
SELECT c.cate_class_id AS cls_id, count(DISTINCT c.account_id) AS quanzi_num,
       count(DISTINCT c.create_user_id) AS quanzhu_num, count(DISTINCT r.user_id) AS quanzi_users
FROM circles c JOIN memberships r ON c.account_id = r.account_id
     JOIN circle_classes k ON c.cate_class_id = k.id, clock
WHERE r.is_dummy = 0 AND c.create_time > as_of - 3600 AND c.create_time < as_of
GROUP BY c.cate_class_id
