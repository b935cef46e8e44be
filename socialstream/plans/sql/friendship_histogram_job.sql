, daily AS (
  SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
         count(DISTINCT (user_lo, user_hi)) AS friendships
  FROM pairs GROUP BY 1, 2
), weekly AS (
  SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
         count(DISTINCT (user_lo, user_hi)) AS friendships
  FROM pairs GROUP BY 1, 2
)
SELECT 'query1_24h' AS channel, window_start, hour_slot, friendships FROM daily
UNION ALL SELECT 'query1_7d', window_start, hour_slot, friendships FROM weekly
