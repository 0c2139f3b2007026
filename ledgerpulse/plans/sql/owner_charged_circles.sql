SELECT create_user_id, count(DISTINCT account_id) AS charged_quanzi_num
FROM circles WHERE account_id IN (SELECT account_id FROM circle_charges)
GROUP BY create_user_id
