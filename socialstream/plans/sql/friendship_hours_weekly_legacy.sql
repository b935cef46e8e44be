SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
       count(DISTINCT (user_lo, user_hi)) AS friendships
FROM legacy_pairs GROUP BY 1, 2
