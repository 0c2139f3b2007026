WITH {credited},
n AS (SELECT invite_user_id, count(DISTINCT user_id) AS invited_users FROM cr GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY invited_users DESC, invite_user_id) AS rank, invite_user_id, invited_users FROM n)
SELECT rank, invite_user_id, invited_users FROM r WHERE rank <= 100
