SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
       count(DISTINCT (user_lo, user_hi)) AS friendships
FROM pairs GROUP BY 1, 2
