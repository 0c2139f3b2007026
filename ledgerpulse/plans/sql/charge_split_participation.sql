SELECT p.account_id, count(DISTINCT p.charge_id) AS split_charges, count(DISTINCT p.user_id) AS participants,
       count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM memberships m WHERE m.account_id = p.account_id
             AND m.user_id = p.user_id AND m.is_dummy = 0) THEN p.user_id END) AS outside_participants
FROM circle_charges p
GROUP BY p.account_id
