SELECT least(user_id_1, user_id_2) AS user_lo, greatest(user_id_1, user_id_2) AS user_hi,
       count(*) FILTER (WHERE user_id_1 < user_id_2) AS lo_first,
       count(*) FILTER (WHERE user_id_1 > user_id_2) AS hi_first
FROM friendships WHERE NOT is_marker AND user_id_1 <> user_id_2
GROUP BY 1, 2 HAVING lo_first > 0 AND hi_first > 0
