WITH {clock}
SELECT create_user_id, count(DISTINCT account_id) AS created_quanzi
FROM circles, clock
WHERE is_delete = 0 AND create_time > as_of - 3600 AND create_time < as_of
GROUP BY create_user_id
