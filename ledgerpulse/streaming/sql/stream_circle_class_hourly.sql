SELECT create_time - create_time % 3600 AS hour_start, cate_class_id,
       count(DISTINCT account_id) AS circles_created, count(DISTINCT create_user_id) AS owners,
       count(DISTINCT CASE WHEN is_delete = 0 THEN account_id END) AS live_circles
FROM circles WHERE create_time IS NOT NULL
GROUP BY 1, 2
