WITH {clock}, {days},
regs AS (SELECT (u.reg_time // 86400) * 86400 AS ds, u.user_id, u.reg_from, u.reg_time
         FROM user_info u, bounds WHERE u.reg_time >= lo AND u.reg_time < hi)
SELECT CAST(epoch_ms(r.ds * 1000) AS DATE) AS day, r.reg_from,
       count(DISTINCT r.user_id) AS registered,
       count(DISTINCT CASE WHEN EXISTS (
         SELECT 1 FROM charges ch WHERE ch.user_id = r.user_id AND ch.is_delete = 0
           AND ch.add_time >= r.reg_time AND ch.add_time < r.reg_time + 604800) THEN r.user_id END) AS activated
FROM regs r
GROUP BY r.ds, r.reg_from
