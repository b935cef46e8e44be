SELECT delivery_id, ts, comment_id, user_id, comment, user_name, comment_replied, post_commented
FROM comments
