WITH {tiers},
users AS (SELECT user_id FROM user_info UNION SELECT user_id FROM memberships),
ow AS (SELECT create_user_id AS user_id, count(DISTINCT account_id) AS n FROM circles GROUP BY 1),
jo AS (SELECT user_id, count(DISTINCT account_id) AS n FROM memberships WHERE is_dummy = 0 GROUP BY 1),
f1 AS (SELECT DISTINCT user_id, id, invite_user_id FROM fm),
lc AS (SELECT user_id, count(DISTINCT charge_id) AS n FROM charges WHERE is_delete = 0 GROUP BY 1),
tr AS (SELECT user_id, min(t) AS t FROM (SELECT user_id, 1 AS t FROM tier1 UNION ALL SELECT user_id, 2 FROM tier2
       UNION ALL SELECT user_id, 3 FROM tier3) GROUP BY 1)
SELECT u.user_id, u.user_id IN (SELECT user_id FROM user_info) AS registered,
       coalesce(ow.n, 0) AS circles_owned, coalesce(jo.n, 0) AS circles_joined,
       f1.id AS first_membership_id, f1.invite_user_id AS first_inviter, coalesce(lc.n, 0) AS live_charges,
       u.user_id IN (SELECT user_id FROM app_sessions WHERE device_id <> '' AND user_id IS NOT NULL) AS native_app,
       CAST(tr.t AS INTEGER) AS referral_tier
FROM users u LEFT JOIN ow ON u.user_id = ow.user_id LEFT JOIN jo ON u.user_id = jo.user_id
LEFT JOIN f1 ON u.user_id = f1.user_id LEFT JOIN lc ON u.user_id = lc.user_id LEFT JOIN tr ON u.user_id = tr.user_id
