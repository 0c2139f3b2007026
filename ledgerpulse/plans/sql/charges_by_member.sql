WITH {clock}
SELECT ch.user_id, count(DISTINCT ch.charge_id) AS charge_num
FROM charges ch, clock
WHERE ch.is_delete = 0 AND ch.charge_time > as_of - 3600 AND ch.charge_time < as_of
  AND ch.user_id IN (SELECT user_id FROM memberships)
GROUP BY ch.user_id
