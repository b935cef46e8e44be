SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
FROM direct GROUP BY 1, 2
