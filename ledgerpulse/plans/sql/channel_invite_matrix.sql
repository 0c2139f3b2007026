WITH {credited}
SELECT a.reg_from AS inviter_reg_from, b.reg_from AS invitee_reg_from, count(DISTINCT cr.user_id) AS invitees
FROM cr LEFT JOIN user_info a ON cr.invite_user_id = a.user_id LEFT JOIN user_info b ON cr.user_id = b.user_id
GROUP BY 1, 2
