-- First rows and the three referral tiers.
fm AS (SELECT * FROM memberships WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)),
tier1 AS (SELECT user_id, invite_user_id, create_time FROM fm
          WHERE user_id = invite_user_id AND is_dummy = 0),
tier2 AS (SELECT user_id, invite_user_id, create_time FROM fm
          WHERE user_id <> invite_user_id AND is_dummy = 0
            AND invite_user_id IN (SELECT user_id FROM tier1)),
tier3 AS (SELECT f.user_id, f.invite_user_id, f.create_time FROM fm f JOIN tier2 s ON f.invite_user_id = s.user_id
          WHERE f.user_id <> f.invite_user_id AND f.is_dummy = 0)
