, marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL '30 minutes' THEN 0 ELSE 1 END AS starts
  FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
  count(*) FILTER (kind = 'friendship') AS friendships,
  count(*) FILTER (kind = 'post') AS posts,
  count(*) FILTER (kind = 'comment') AS comments
FROM numbered GROUP BY user_id, session
