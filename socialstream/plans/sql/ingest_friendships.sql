SELECT delivery_id, ts, user_id_1, user_id_2, is_marker FROM friendships
