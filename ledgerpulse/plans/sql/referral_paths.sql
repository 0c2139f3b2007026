-- Paths by how far they reach: to tier 3, to tier 2, or no further than the referrer.
WITH {tiers}
SELECT a.user_id, b.user_id AS lv2, c.user_id AS lv3
FROM tier1 a, tier2 b, tier3 c WHERE b.invite_user_id = a.user_id AND c.invite_user_id = b.user_id
UNION ALL
SELECT a.user_id, b.user_id, NULL
FROM tier1 a, tier2 b WHERE b.invite_user_id = a.user_id AND b.user_id NOT IN (SELECT invite_user_id FROM tier3)
UNION ALL
SELECT user_id, NULL, NULL FROM tier1 WHERE user_id NOT IN (SELECT invite_user_id FROM tier2)
