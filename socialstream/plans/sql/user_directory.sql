, authored AS (
  SELECT user_id, user_name, ts, received_at, delivery_id FROM posts
  UNION ALL SELECT user_id, user_name, ts, received_at, delivery_id FROM comments
)
SELECT user_id, arg_max(user_name, (ts, received_at, delivery_id)) AS user_name,
       max(ts) AS name_ts, count(*) AS lines
FROM authored GROUP BY user_id
