SELECT id, user_id, account_id, invite_user_id, is_dummy, create_time FROM memberships
WHERE id IN (SELECT min(id) FROM memberships GROUP BY user_id)
