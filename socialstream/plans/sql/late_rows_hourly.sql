, rows AS (
  SELECT 'friendship' AS feed, delivery_id, received_at, ts FROM friendships WHERE NOT is_marker
  UNION ALL SELECT 'post', delivery_id, received_at, ts FROM posts
  UNION ALL SELECT 'comment', delivery_id, received_at, ts FROM comments
), marked AS (
  SELECT *, max(ts) OVER (PARTITION BY feed ORDER BY received_at, delivery_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM rows
)
SELECT feed, delivery_id, ts, time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, watermark
FROM marked WHERE watermark >= time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR
