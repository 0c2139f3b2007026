WITH {clock},
live AS (
  SELECT c.account_id, c.cate_class_id AS class_id FROM circles c, clock
  WHERE c.is_delete = 0 AND c.create_time < as_of
    AND c.account_id IN (SELECT m.account_id FROM memberships m, clock m_clock
                         WHERE m.is_dummy = 0 AND m.create_time < m_clock.as_of)),
newest AS (
  SELECT ch.account_id, max(ch.add_time) AS last_add FROM charges ch, clock
  WHERE ch.is_delete = 0 AND ch.add_time < as_of GROUP BY ch.account_id),
per AS (
  SELECT l.class_id,
         count(DISTINCT l.account_id) AS live_circles,
         count(DISTINCT CASE WHEN n.last_add IS NULL OR n.last_add < (SELECT as_of FROM clock) - 7 * 86400
                             THEN l.account_id END) AS dormant_circles,
         count(DISTINCT CASE WHEN n.last_add IS NULL THEN l.account_id END) AS never_charged_circles
  FROM live l LEFT JOIN newest n ON n.account_id = l.account_id
  GROUP BY l.class_id)
SELECT coalesce(p.class_id, k.id) AS class_id, k.name AS class_name,
       coalesce(p.live_circles, 0) AS live_circles,
       coalesce(p.dormant_circles, 0) AS dormant_circles,
       coalesce(p.never_charged_circles, 0) AS never_charged_circles
FROM per p FULL OUTER JOIN circle_classes k ON k.id = p.class_id
