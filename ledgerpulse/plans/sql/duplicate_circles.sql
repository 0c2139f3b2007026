WITH members AS (
  SELECT DISTINCT account_id, user_id FROM memberships
  WHERE is_dummy = 0 AND account_id IN (SELECT account_id FROM circles WHERE is_delete = 0)),
sizes AS (SELECT account_id, count(*) AS size FROM members GROUP BY account_id),
pairs AS (
  SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_members
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.account_id < b.account_id GROUP BY ALL)
SELECT account_a, account_b, shared_members, shared_members / (a.size + b.size - shared_members) AS member_share
FROM pairs JOIN sizes a ON a.account_id = account_a JOIN sizes b ON b.account_id = account_b
WHERE 5 * shared_members >= 4 * (a.size + b.size - shared_members)
