, ranked AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
)
SELECT window_start, strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || user_id || ' , ' || score, '' ORDER BY rank) AS line FROM ranked GROUP BY 1
