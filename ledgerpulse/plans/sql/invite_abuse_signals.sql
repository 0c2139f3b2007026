WITH invited AS (
  SELECT DISTINCT invite_user_id AS inviter_id, user_id, create_time AS at FROM memberships
  WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)
    AND is_dummy = 0 AND invite_user_id <> 0 AND invite_user_id <> user_id),
near AS (
  SELECT a.inviter_id, a.user_id, count(*) AS n FROM invited a JOIN invited b
    ON b.inviter_id = a.inviter_id AND b.at >= a.at AND b.at < a.at + 3600 GROUP BY ALL),
devices AS (SELECT DISTINCT user_id, device_id FROM app_sessions WHERE trim(device_id, ' ') <> ''),
shared AS (
  SELECT DISTINCT i.inviter_id, i.user_id FROM invited i JOIN devices d USING (user_id)
  WHERE EXISTS (SELECT 1 FROM devices o WHERE o.device_id = d.device_id AND o.user_id <> i.user_id
                AND (o.user_id = i.inviter_id OR (i.inviter_id, o.user_id) IN (SELECT (inviter_id, user_id) FROM invited))))
SELECT inviter_id, count(*) AS invitees,
       (SELECT max(n) FROM near WHERE near.inviter_id = i.inviter_id) AS peak_hour_invitees,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM charges WHERE is_delete = 0)
                          AND user_id NOT IN (SELECT user_id FROM app_sessions WHERE user_id IS NOT NULL)) AS silent_invitees,
       (SELECT count(*) FROM shared WHERE shared.inviter_id = i.inviter_id) AS shared_device_invitees
FROM invited i GROUP BY inviter_id
