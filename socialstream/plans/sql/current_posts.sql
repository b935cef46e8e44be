SELECT post_id, arg_max(ts, (ts, received_at, delivery_id)) AS ts,
       arg_max(user_id, (ts, received_at, delivery_id)) AS user_id,
       arg_max(post, (ts, received_at, delivery_id)) AS post,
       arg_max(user_name, (ts, received_at, delivery_id)) AS user_name,
       count(*) AS versions
FROM posts GROUP BY post_id
