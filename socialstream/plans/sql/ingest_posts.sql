SELECT delivery_id, ts, post_id, user_id, post, user_name FROM posts
