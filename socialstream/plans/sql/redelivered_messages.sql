, messages AS (
  SELECT 'friendship' AS feed, delivery_id, received_at, CAST(NULL AS VARCHAR) AS channel, line AS message FROM friendship_log
  UNION ALL SELECT 'post', delivery_id, received_at, NULL, line FROM post_log
  UNION ALL SELECT 'comment', delivery_id, received_at, NULL, line FROM comment_log
  UNION ALL SELECT 'result', delivery_id, received_at, channel, body FROM result_msgs
)
, ranked AS (
  SELECT feed, delivery_id, received_at,
         first_value(delivery_id) OVER w AS first_delivery_id,
         first_value(received_at) OVER w AS first_at
  FROM messages WHERE message IS NOT NULL
  WINDOW w AS (PARTITION BY feed, channel, message ORDER BY delivery_id)
)
SELECT feed, delivery_id, first_delivery_id,
       (epoch_us(received_at) - epoch_us(first_at)) / 1000000.0 AS delay_seconds
FROM ranked WHERE delivery_id <> first_delivery_id
