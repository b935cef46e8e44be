SELECT delivery_id, ts, comment_id, user_id, post_id FROM direct
