SELECT DISTINCT id, user_id, account_id, invite_user_id, is_dummy, create_time FROM memberships
