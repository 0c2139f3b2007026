SELECT table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM (
SELECT 'user_info' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM user_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info)) AS bad_rows
UNION ALL
SELECT 'user_info', 'null_key', (SELECT count(*) FROM user_info WHERE user_id IS NULL)
UNION ALL
SELECT 'user_info', 'key_conflict', (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM user_info) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL
SELECT 'circles' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM circles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circles)) AS bad_rows
UNION ALL
SELECT 'circles', 'null_key', (SELECT count(*) FROM circles WHERE account_id IS NULL)
UNION ALL
SELECT 'circles', 'key_conflict', (SELECT count(*) FROM (SELECT account_id FROM (SELECT DISTINCT * FROM circles) WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
UNION ALL
SELECT 'memberships' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM memberships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM memberships)) AS bad_rows
UNION ALL
SELECT 'memberships', 'null_key', (SELECT count(*) FROM memberships WHERE id IS NULL)
UNION ALL
SELECT 'memberships', 'key_conflict', (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM memberships) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'charges' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) AS bad_rows
UNION ALL
SELECT 'charges', 'null_key', (SELECT count(*) FROM charges WHERE charge_id IS NULL)
UNION ALL
SELECT 'charges', 'key_conflict', (SELECT count(*) FROM (SELECT charge_id FROM (SELECT DISTINCT * FROM charges) WHERE charge_id IS NOT NULL GROUP BY charge_id HAVING count(*) > 1))
UNION ALL
SELECT 'circle_charges' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM circle_charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circle_charges)) AS bad_rows
UNION ALL
SELECT 'app_sessions' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM app_sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_sessions)) AS bad_rows
UNION ALL
SELECT 'app_sessions', 'null_key', (SELECT count(*) FROM app_sessions WHERE session_id IS NULL)
UNION ALL
SELECT 'app_sessions', 'key_conflict', (SELECT count(*) FROM (SELECT session_id FROM (SELECT DISTINCT * FROM app_sessions) WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1))
UNION ALL
SELECT 'charge_categories' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM charge_categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charge_categories)) AS bad_rows
UNION ALL
SELECT 'charge_categories', 'null_key', (SELECT count(*) FROM charge_categories WHERE id IS NULL)
UNION ALL
SELECT 'charge_categories', 'key_conflict', (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM charge_categories) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'circle_classes' AS table_name, 'repeated_row' AS check_name, (SELECT count(*) FROM circle_classes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circle_classes)) AS bad_rows
UNION ALL
SELECT 'circle_classes', 'null_key', (SELECT count(*) FROM circle_classes WHERE id IS NULL)
UNION ALL
SELECT 'circle_classes', 'key_conflict', (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM circle_classes) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'circles', 'missing_circles_cate_class_id', (SELECT count(*) FROM circles WHERE cate_class_id IS NOT NULL AND cate_class_id NOT IN (SELECT id FROM circle_classes WHERE id IS NOT NULL))
UNION ALL
SELECT 'memberships', 'missing_memberships_account_id', (SELECT count(*) FROM memberships WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM circles WHERE account_id IS NOT NULL))
UNION ALL
SELECT 'memberships', 'missing_memberships_user_id', (SELECT count(*) FROM memberships WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL))
UNION ALL
SELECT 'charges', 'missing_charges_cate_fid', (SELECT count(*) FROM charges WHERE cate_fid IS NOT NULL AND cate_fid NOT IN (SELECT id FROM charge_categories WHERE id IS NOT NULL))
UNION ALL
SELECT 'charges', 'missing_charges_account_id', (SELECT count(*) FROM charges WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM circles WHERE account_id IS NOT NULL))
UNION ALL
SELECT 'circle_charges', 'missing_circle_charges_charge_id', (SELECT count(*) FROM circle_charges WHERE charge_id IS NOT NULL AND charge_id NOT IN (SELECT charge_id FROM charges WHERE charge_id IS NOT NULL))
UNION ALL
SELECT 'app_sessions', 'missing_app_sessions_user_id', (SELECT count(*) FROM app_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL))
)
