WITH ledger AS (SELECT DISTINCT charge_id, user_id, add_time FROM charges WHERE is_delete = 0),
opened AS (
  SELECT user_id, start_time, max(session_id) AS session_id, arg_max(coalesce(device_id, '') <> '', session_id) AS native
  FROM app_sessions WHERE user_id IS NOT NULL GROUP BY ALL),
opened_native AS (
  SELECT user_id, start_time, max(session_id) AS session_id FROM app_sessions
  WHERE user_id IS NOT NULL AND device_id <> '' GROUP BY ALL)
SELECT charge_id, l.user_id, o.session_id, o.native AS native_app, add_time - o.start_time AS seconds_since,
       n.session_id AS native_session_id, add_time - n.start_time AS native_seconds_since
FROM ledger l
ASOF LEFT JOIN opened o ON o.user_id = l.user_id AND o.start_time <= add_time
ASOF LEFT JOIN opened_native n ON n.user_id = l.user_id AND n.start_time <= add_time
