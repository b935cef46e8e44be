SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
FROM actions GROUP BY 1, 2
