WITH {credited},
regs AS (SELECT DISTINCT user_id, reg_from, reg_time FROM user_info WHERE reg_time IS NOT NULL),
act AS (
  SELECT r.user_id, r.reg_from,
         EXISTS (SELECT 1 FROM charges ch
                 WHERE ch.user_id = r.user_id AND ch.is_delete = 0
                   AND ch.add_time >= r.reg_time AND ch.add_time < r.reg_time + 604800) AS activated
  FROM regs r),
rates AS (
  SELECT reg_from, avg(CASE WHEN activated THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
  FROM act GROUP BY reg_from),
inv AS (SELECT DISTINCT user_id, invite_user_id FROM cr)
SELECT i.invite_user_id,
       count(*) AS invitee_registrations,
       count(*) FILTER (WHERE a.activated) AS activated_registrations,
       sum(rt.rate) AS expected_activated,
       CASE WHEN sum(rt.rate) > 0 THEN count(*) FILTER (WHERE a.activated) / sum(rt.rate) END AS activation_lift
FROM inv i
JOIN act a ON a.user_id = i.user_id
JOIN rates rt ON rt.reg_from IS NOT DISTINCT FROM a.reg_from
GROUP BY i.invite_user_id
