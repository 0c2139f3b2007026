WITH c AS (SELECT DISTINCT account_id, cate_class_id FROM circles),
s AS (SELECT account_id, count(DISTINCT user_id) AS n FROM memberships WHERE is_dummy = 0 GROUP BY 1)
SELECT c.cate_class_id, coalesce(s.n, 0) AS real_members, count(DISTINCT c.account_id) AS circles
FROM c LEFT JOIN s ON c.account_id = s.account_id
GROUP BY 1, 2
