, hd AS (
  SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
         count(DISTINCT (user_lo, user_hi)) AS friendships
  FROM pairs GROUP BY 1, 2
), hw AS (
  SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, hour_slot,
         count(DISTINCT (user_lo, user_hi)) AS friendships
  FROM pairs GROUP BY 1, 2
), p1 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, post_id, comments FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, post_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
      FROM direct GROUP BY 1, 2)
  ) WHERE rank <= 10
), p2 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, post_id, comments FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, post_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
      FROM direct GROUP BY 1, 2)
  ) WHERE rank <= 10
), p3 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, post_id, comments FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY comments DESC, post_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, post_id, count(*) AS comments
      FROM direct GROUP BY 1, 2)
  ) WHERE rank <= 10
), u1 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
), u2 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
), u3 AS (
  SELECT window_start, CAST(rank AS INTEGER) AS rank, user_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY score DESC, user_id) AS rank FROM (
      SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') AS window_start, user_id, count(*) AS score
      FROM actions GROUP BY 1, 2)
  ) WHERE rank <= 10
), events AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour_slot, received_at, 0 AS kind, NULL AS marker_delivery_id, NULL AS marker_ts
  FROM friendships WHERE NOT is_marker
  UNION ALL
  SELECT CAST(hour(ts) AS INTEGER), received_at, 1, delivery_id, ts FROM friendships WHERE is_marker
), running AS (
  SELECT *, sum(1 - kind) OVER (PARTITION BY hour_slot ORDER BY received_at, kind
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS friendships
  FROM events
), snapshots AS (
  SELECT CAST(marker_delivery_id AS BIGINT) AS marker_delivery_id, CAST(marker_ts AS TIMESTAMP) AS marker_ts,
         hour_slot, CAST(friendships AS BIGINT) AS friendships
  FROM running WHERE kind = 1
)
SELECT 'query1_24h' AS channel, strftime(window_start, '%Y-%m-%d') || string_agg(' , ' || friendships || '_' || hour_slot, '' ORDER BY hour_slot) AS line FROM hd GROUP BY window_start
UNION ALL SELECT 'query1_7d', strftime(window_start, '%Y-%m-%d') || string_agg(' , ' || friendships || '_' || hour_slot, '' ORDER BY hour_slot) FROM hw GROUP BY window_start
UNION ALL SELECT 'query1_4ever', hour_slot || ' , ' || friendships FROM snapshots
UNION ALL SELECT 'query2_1h', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || post_id || ' , ' || comments, '' ORDER BY rank) FROM p1 GROUP BY window_start
UNION ALL SELECT 'query2_1d', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || post_id || ' , ' || comments, '' ORDER BY rank) FROM p2 GROUP BY window_start
UNION ALL SELECT 'query2_1w', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || post_id || ' , ' || comments, '' ORDER BY rank) FROM p3 GROUP BY window_start
UNION ALL SELECT 'query3_1h', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || user_id || ' , ' || score, '' ORDER BY rank) FROM u1 GROUP BY window_start
UNION ALL SELECT 'query3_1d', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || user_id || ' , ' || score, '' ORDER BY rank) FROM u2 GROUP BY window_start
UNION ALL SELECT 'query3_1w', strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || user_id || ' , ' || score, '' ORDER BY rank) FROM u3 GROUP BY window_start
