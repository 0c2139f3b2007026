SELECT 'user_info' AS table_name, (SELECT count(*) FROM user_info) AS raw_rows,
       (SELECT count(*) FROM user_info) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM user_info) GROUP BY user_id HAVING count(*) > 1)) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM user_info)
UNION ALL
SELECT 'circles' AS table_name, (SELECT count(*) FROM circles) AS raw_rows,
       (SELECT count(*) FROM circles) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE account_id IN (SELECT account_id FROM (SELECT DISTINCT * FROM circles) GROUP BY account_id HAVING count(*) > 1)) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM circles)
UNION ALL
SELECT 'memberships' AS table_name, (SELECT count(*) FROM memberships) AS raw_rows,
       (SELECT count(*) FROM memberships) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM memberships) GROUP BY id HAVING count(*) > 1)
         OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM circles))) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM memberships)
UNION ALL
SELECT 'charges' AS table_name, (SELECT count(*) FROM charges) AS raw_rows,
       (SELECT count(*) FROM charges) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE charge_id IN (SELECT charge_id FROM (SELECT DISTINCT * FROM charges) GROUP BY charge_id HAVING count(*) > 1)
         OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM circles))) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM charges)
UNION ALL
SELECT 'circle_charges' AS table_name, (SELECT count(*) FROM circle_charges) AS raw_rows,
       (SELECT count(*) FROM circle_charges) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM circles))
         OR charge_id NOT IN (SELECT charge_id FROM charges)) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM circle_charges)
UNION ALL
SELECT 'app_sessions' AS table_name, (SELECT count(*) FROM app_sessions) AS raw_rows,
       (SELECT count(*) FROM app_sessions) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE session_id IN (SELECT session_id FROM (SELECT DISTINCT * FROM app_sessions) GROUP BY session_id HAVING count(*) > 1)) AS quarantined_rows,
       count(*) - quarantined_rows AS clean_rows
FROM (SELECT DISTINCT * FROM app_sessions)
