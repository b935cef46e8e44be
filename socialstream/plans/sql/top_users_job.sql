, h AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
), d AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
), w AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
)
SELECT 'query3_1h' AS channel, * FROM h UNION ALL SELECT 'query3_1d', * FROM d UNION ALL SELECT 'query3_1w', * FROM w
