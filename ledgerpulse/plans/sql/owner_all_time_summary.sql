WITH o AS (SELECT create_user_id, count(DISTINCT account_id) AS circles_created,
                  count(DISTINCT CASE WHEN is_delete = 0 THEN account_id END) AS live_circles
           FROM circles WHERE create_user_id IS NOT NULL GROUP BY create_user_id),
i AS (SELECT invite_user_id, count(DISTINCT user_id) AS members_invited FROM memberships
      WHERE is_dummy = 0 AND user_id <> invite_user_id GROUP BY invite_user_id),
x AS (SELECT c.create_user_id, count(DISTINCT ch.charge_id) AS circle_charges_live
      FROM charges ch JOIN circles c ON ch.account_id = c.account_id
      WHERE ch.is_delete = 0 GROUP BY c.create_user_id)
SELECT o.create_user_id, circles_created, live_circles, coalesce(members_invited, 0) AS members_invited,
       coalesce(circle_charges_live, 0) AS circle_charges_live
FROM o LEFT JOIN i ON o.create_user_id = i.invite_user_id LEFT JOIN x ON o.create_user_id = x.create_user_id
