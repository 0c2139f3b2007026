WITH gone AS (SELECT DISTINCT user_id FROM user_info WHERE user_id % 97 = 0),
charge_ids AS (SELECT charge_id FROM charges WHERE user_id IN (SELECT user_id FROM gone)),
member_ids AS (SELECT id FROM memberships WHERE user_id IN (SELECT user_id FROM gone)),
marked AS (
  SELECT 'user_info' AS table_name, user_id IN (SELECT user_id FROM gone) AS deleted, false AS named FROM user_info
  UNION ALL SELECT 'circles', false, create_user_id IN (SELECT user_id FROM gone) FROM circles
  UNION ALL SELECT 'memberships', user_id IN (SELECT user_id FROM gone), invite_user_id IN (SELECT user_id FROM gone) FROM memberships
  UNION ALL SELECT 'charges', user_id IN (SELECT user_id FROM gone), false FROM charges
  UNION ALL SELECT 'circle_charges', coalesce(user_id IN (SELECT user_id FROM gone), false)
    OR coalesce(charge_id IN (SELECT charge_id FROM charge_ids), false), false FROM circle_charges
  UNION ALL SELECT 'app_sessions', user_id IN (SELECT user_id FROM gone), false FROM app_sessions
  UNION ALL SELECT 'membership_history', membership_id IN (SELECT id FROM member_ids), false FROM membership_history
  UNION ALL SELECT 'charge_history', charge_id IN (SELECT charge_id FROM charge_ids), false FROM charge_history
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE deleted) AS rows_deleted,
  count(*) FILTER (WHERE named AND NOT coalesce(deleted, false)) AS rows_changed,
  count(*) FILTER (WHERE NOT coalesce(deleted, false)) AS rows_left
FROM marked GROUP BY table_name
