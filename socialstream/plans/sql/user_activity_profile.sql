, parts AS (
  SELECT user_id_1 AS user_id, ts, 1 AS started, 0 AS received, 0 AS posts, 0 AS direct, 0 AS replies
  FROM friendships WHERE NOT is_marker
  UNION ALL SELECT user_id_2, ts, 0, 1, 0, 0, 0 FROM friendships WHERE NOT is_marker
  UNION ALL SELECT user_id, ts, 0, 0, 1, 0, 0 FROM posts
  UNION ALL SELECT user_id, ts, 0, 0, 0, CASE WHEN comment_replied IS NULL THEN 1 ELSE 0 END,
                   CASE WHEN comment_replied IS NULL THEN 0 ELSE 1 END FROM comments
)
SELECT user_id, CAST(sum(started) AS BIGINT) AS friendships_started, CAST(sum(received) AS BIGINT) AS friendships_received,
       CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(direct) AS BIGINT) AS direct_comments,
       CAST(sum(replies) AS BIGINT) AS replies, min(ts) AS first_ts, max(ts) AS last_ts
FROM parts GROUP BY user_id
