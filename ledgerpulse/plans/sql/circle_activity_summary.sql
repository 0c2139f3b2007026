WITH c AS (SELECT DISTINCT account_id, create_user_id, cate_class_id, is_delete FROM circles),
m AS (SELECT account_id, count(DISTINCT CASE WHEN is_dummy = 0 THEN user_id END) AS real_members,
             count(DISTINCT CASE WHEN is_dummy = 1 THEN user_id END) AS placeholders
      FROM memberships GROUP BY account_id),
x AS (SELECT account_id, count(DISTINCT charge_id) AS live_charges, count(DISTINCT user_id) AS chargers,
             max(add_time) AS last_add_time
      FROM charges WHERE is_delete = 0 GROUP BY account_id)
SELECT c.account_id, c.create_user_id, c.cate_class_id, c.is_delete,
       coalesce(real_members, 0) AS real_members, coalesce(placeholders, 0) AS placeholders,
       coalesce(live_charges, 0) AS live_charges, coalesce(chargers, 0) AS chargers, last_add_time
FROM c LEFT JOIN m ON c.account_id = m.account_id LEFT JOIN x ON c.account_id = x.account_id
