, hist AS (
  SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
         count(DISTINCT (user_lo, user_hi)) AS friendships
  FROM pairs GROUP BY 1, 2
)
SELECT window_start, strftime(window_start, '%Y-%m-%d') || string_agg(' , ' || friendships || '_' || hour_slot, '' ORDER BY hour_slot) AS line FROM hist GROUP BY 1
