WITH used AS (
  SELECT make_timestamp(add_time * 1000000)::DATE AS day, name, charge_id, user_id
  FROM charges JOIN charge_categories ON id = cate_fid WHERE add_time IS NOT NULL)
SELECT period, CASE period WHEN 'day' THEN day ELSE date_trunc(period, day)::DATE END AS period_start, name,
       count(DISTINCT charge_id) AS charge_num, count(DISTINCT user_id) AS charge_users
FROM used, (VALUES ('day'), ('week'), ('month')) AS periods(period)
GROUP BY ALL
