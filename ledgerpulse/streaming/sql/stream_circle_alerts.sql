WITH entries AS (
  SELECT DISTINCT charge_id, account_id, add_time FROM charges
  WHERE is_delete = 0 AND account_id IS NOT NULL AND add_time IS NOT NULL),
recent AS (
  SELECT DISTINCT account_id, add_time, count(*) OVER (
    PARTITION BY account_id ORDER BY add_time RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS n
  FROM entries),
steps AS (
  SELECT *, lag(n) OVER circle AS n_before, lead(add_time) OVER circle AS next_time FROM recent
  WINDOW circle AS (PARTITION BY account_id ORDER BY add_time))
SELECT account_id, 'burst' AS kind, add_time AS raised_at, n AS entries FROM steps WHERE n >= 10 AND coalesce(n_before, 0) < 10
UNION ALL
SELECT account_id, 'silence', add_time + 86400, n FROM steps
WHERE (next_time IS NULL OR next_time > add_time + 86400) AND add_time + 86400 <= (SELECT max(add_time) FROM entries)
