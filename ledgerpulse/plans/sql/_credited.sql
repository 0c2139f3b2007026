-- First rows crediting a real invitee to another user.
fm AS (SELECT * FROM memberships WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)),
cr AS (SELECT user_id, invite_user_id FROM fm
       WHERE is_dummy = 0 AND invite_user_id IS NOT NULL AND invite_user_id <> 0 AND invite_user_id <> user_id)
