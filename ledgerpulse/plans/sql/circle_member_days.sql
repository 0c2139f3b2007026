-- Every moment at which a flag changes cuts a circle's time; a piece counts once for each user who is a live member then.
WITH clock AS (SELECT max(add_time) AS as_of FROM charges),
own_circles AS (SELECT DISTINCT account_id, create_time, is_delete FROM circles),
own_members AS (SELECT DISTINCT id, account_id, user_id, create_time, is_dummy FROM memberships),
cuts AS (
  SELECT account_id, create_time AS moment FROM own_circles
  UNION SELECT account_id, valid_from FROM circle_history
  UNION SELECT account_id, create_time FROM own_members
  UNION SELECT m.account_id, valid_from FROM membership_history JOIN own_members m ON m.id = membership_id
  UNION SELECT account_id, as_of FROM own_circles, clock),
pieces AS (
  SELECT account_id, moment, lead(moment) OVER (PARTITION BY account_id ORDER BY moment) AS until
  FROM cuts, clock WHERE moment <= as_of),
live_pieces AS (
  SELECT p.* FROM pieces p JOIN own_circles c USING (account_id)
  WHERE until > moment AND create_time <= moment AND coalesce((
    SELECT arg_max(h.is_delete, (h.valid_from, h.version_id)) FROM circle_history h
    WHERE h.account_id = p.account_id AND h.valid_from <= p.moment), c.is_delete) = 0),
present AS (
  SELECT DISTINCT p.account_id, p.moment, p.until, m.user_id
  FROM live_pieces p JOIN own_members m ON m.account_id = p.account_id AND m.create_time <= p.moment
  WHERE coalesce((
    SELECT arg_max(h.is_dummy, (h.valid_from, h.version_id)) FROM membership_history h
    WHERE h.membership_id = m.id AND h.valid_from <= p.moment), m.is_dummy) = 0),
days AS (SELECT account_id, sum(until - moment) / 86400.0::DOUBLE AS member_days FROM present GROUP BY account_id),
used AS (
  SELECT account_id, count(DISTINCT charge_id) AS live_charges FROM charges, clock
  WHERE is_delete = 0 AND add_time < as_of GROUP BY account_id)
SELECT account_id, coalesce(member_days, 0)::DOUBLE AS member_days, coalesce(live_charges, 0) AS live_charges,
       coalesce(live_charges, 0) / nullif(member_days, 0) AS charges_per_member_day
FROM (SELECT DISTINCT account_id FROM circles) LEFT JOIN days USING (account_id) LEFT JOIN used USING (account_id)
