, counts AS (
  SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
  FROM direct GROUP BY 1, 2
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, post_id, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, post_id) AS rank FROM counts
) WHERE rank <= 10
