SELECT delivery_id, ts, user_id_1 AS user_id FROM friendships WHERE NOT is_marker AND user_id_1 = user_id_2
