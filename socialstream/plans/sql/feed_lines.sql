SELECT 'friendship' AS feed, delivery_id, line AS value FROM friendship_log
UNION ALL SELECT 'post', delivery_id, line FROM post_log
UNION ALL SELECT 'comment', delivery_id, line FROM comment_log
