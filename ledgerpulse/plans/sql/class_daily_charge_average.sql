WITH {clock}, {days},
cc AS (SELECT DISTINCT account_id, cate_class_id AS class_id FROM circles
       WHERE cate_class_id IN (SELECT id FROM circle_classes)),
ch AS (SELECT (x.add_time // 86400) * 86400 AS ds, x.account_id, x.charge_id, cc.class_id
       FROM charges x JOIN cc ON x.account_id = cc.account_id, bounds
       WHERE x.is_delete = 0 AND x.add_time >= lo AND x.add_time < hi),
pc AS (SELECT ds, class_id, count(DISTINCT account_id) AS active_circles, count(DISTINCT charge_id) AS charge_num
       FROM ch GROUP BY 1, 2),
act AS (SELECT DISTINCT ds, class_id, account_id FROM ch),
mem AS (SELECT a.ds, a.class_id, a.account_id,
               count(DISTINCT CASE WHEN m.create_time < a.ds + 86400 THEN m.user_id END) AS real_members
        FROM act a LEFT JOIN memberships m ON m.account_id = a.account_id AND m.is_dummy = 0
        GROUP BY 1, 2, 3),
am AS (SELECT ds, class_id, avg(real_members) AS avg_real_members FROM mem GROUP BY 1, 2)
SELECT CAST(epoch_ms(d.ds * 1000) AS DATE) AS day, k.id AS class_id,
       coalesce(pc.active_circles, 0) AS active_circles, coalesce(pc.charge_num, 0) AS charge_num,
       CASE WHEN pc.active_circles > 0 THEN pc.charge_num / pc.active_circles END AS avg_charges_per_circle,
       am.avg_real_members
FROM days d CROSS JOIN circle_classes k
LEFT JOIN pc ON pc.ds = d.ds AND pc.class_id = k.id
LEFT JOIN am ON am.ds = d.ds AND am.class_id = k.id
