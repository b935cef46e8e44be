, marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL '30 minutes' THEN 0 ELSE 1 END AS starts
  FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
), sessions AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY user_id, session
), breaks AS (
  SELECT user_id, session_end AS away_from, lead(session_start) OVER (PARTITION BY user_id ORDER BY session_start) AS back_at FROM sessions
), authors AS (
  SELECT 'post' AS kind, post_id AS text_id, arg_min(user_id, delivery_id) AS author FROM posts GROUP BY post_id
  UNION ALL SELECT 'comment', comment_id, arg_min(user_id, delivery_id) FROM comments GROUP BY comment_id
), answered AS (
  SELECT c.ts, c.comment_id, c.user_id AS writer, author
  FROM comments c JOIN authors ON text_id = coalesce(comment_replied, post_commented)
   AND kind = CASE WHEN comment_replied IS NULL THEN 'post' ELSE 'comment' END
  WHERE c.user_id <> author
)
SELECT user_id, away_from, back_at, count(DISTINCT comment_id) AS answers, count(DISTINCT writer) AS people
FROM breaks JOIN answered ON author = user_id AND ts > away_from AND ts <= back_at
GROUP BY user_id, away_from, back_at
