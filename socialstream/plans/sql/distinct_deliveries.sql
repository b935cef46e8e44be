, messages AS (
  SELECT 'friendship' AS feed, delivery_id, received_at, CAST(NULL AS VARCHAR) AS channel, line AS message FROM friendship_log
  UNION ALL SELECT 'post', delivery_id, received_at, NULL, line FROM post_log
  UNION ALL SELECT 'comment', delivery_id, received_at, NULL, line FROM comment_log
  UNION ALL SELECT 'result', delivery_id, received_at, channel, body FROM result_msgs
)
SELECT feed, min(delivery_id) AS delivery_id, arg_min(received_at, delivery_id) AT TIME ZONE 'UTC' AS received_at,
       message, channel, count(*) AS copies
FROM messages WHERE message IS NOT NULL
GROUP BY feed, channel, message
