WITH {clock},
owners AS (SELECT create_user_id AS owner, min(create_time) AS owner_since FROM circles GROUP BY owner),
newcomers AS (
  SELECT user_id AS newcomer, max(reg_time) AS registered FROM user_info, clock
  WHERE reg_time BETWEEN as_of - 3599 AND as_of - 1 GROUP BY newcomer)
SELECT invite_user_id, count(DISTINCT user_id) AS invited_users FROM memberships
WHERE is_dummy = 0 AND EXISTS (
  FROM owners, newcomers WHERE owner = invite_user_id AND newcomer = user_id AND owner_since < registered)
GROUP BY invite_user_id
