WITH p AS (SELECT DISTINCT ch.charge_id, k.id AS class_id, k.name AS class_name, g.name
           FROM charges ch JOIN circles c ON ch.account_id = c.account_id
           JOIN circle_classes k ON c.cate_class_id = k.id
           JOIN charge_categories g ON ch.cate_fid = g.id
           WHERE ch.is_delete = 0),
n AS (SELECT class_id, class_name, name, count(DISTINCT charge_id) AS charge_num FROM p GROUP BY 1, 2, 3),
t AS (SELECT class_id, count(DISTINCT charge_id) AS class_total FROM p GROUP BY 1)
SELECT n.class_id, n.class_name, n.name, n.charge_num, n.charge_num / t.class_total AS share
FROM n JOIN t ON n.class_id = t.class_id
