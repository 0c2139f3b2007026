WITH {credited},
app AS (SELECT DISTINCT user_id FROM app_sessions WHERE device_id <> '')
SELECT cr.invite_user_id, count(DISTINCT cr.user_id) AS invitees, count(DISTINCT app.user_id) AS app_invitees,
       count(DISTINCT app.user_id) / count(DISTINCT cr.user_id) AS app_rate
FROM cr LEFT JOIN app ON cr.user_id = app.user_id
GROUP BY cr.invite_user_id
