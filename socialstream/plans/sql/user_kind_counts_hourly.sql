SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, kind, count(*) AS lines
FROM actions GROUP BY 1, 2, 3
