, ranked AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, post_id, comments FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, post_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
      FROM direct GROUP BY 1, 2)
  ) WHERE rank <= 10
)
SELECT window_start, strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || post_id || ' , ' || comments, '' ORDER BY rank) AS line FROM ranked GROUP BY 1
