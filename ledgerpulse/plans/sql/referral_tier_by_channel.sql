WITH {tiers},
tu AS (SELECT DISTINCT user_id, 1 AS tier FROM tier1 UNION SELECT DISTINCT user_id, 2 FROM tier2
       UNION SELECT DISTINCT user_id, 3 FROM tier3)
SELECT u.reg_from,
       count(DISTINCT CASE WHEN tier = 1 THEN tu.user_id END) AS tier1_users,
       count(DISTINCT CASE WHEN tier = 2 THEN tu.user_id END) AS tier2_users,
       count(DISTINCT CASE WHEN tier = 3 THEN tu.user_id END) AS tier3_users
FROM tu LEFT JOIN user_info u ON tu.user_id = u.user_id
GROUP BY u.reg_from
