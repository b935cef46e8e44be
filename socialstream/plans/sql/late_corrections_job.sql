, arrived AS (
  SELECT 'friendship' AS queue, ts, CAST(hour(ts) AS INTEGER) AS hour_slot, least(user_id_1, user_id_2) AS lo, greatest(user_id_1, user_id_2) AS hi,
         user_id_1 AS user_id, CAST(NULL AS BIGINT) AS post_id, received_at, delivery_id FROM friendships WHERE NOT is_marker
  UNION ALL SELECT 'post', ts, NULL, NULL, NULL, user_id, NULL, received_at, delivery_id FROM posts
  UNION ALL SELECT 'comment', ts, NULL, NULL, NULL, user_id, post_commented, received_at, delivery_id FROM comments
), latest AS (
  SELECT *, max(ts) OVER (PARTITION BY queue ORDER BY received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM arrived
), lengths(grain, len) AS (
  VALUES ('1h', INTERVAL '1 hour'), ('1d', INTERVAL '1 day'), ('1w', INTERVAL '7 days')
), windows AS (
  SELECT l.*, grain, CASE grain WHEN '1h' THEN time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01')
                                WHEN '1d' THEN time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01')
                                ELSE time_bucket(INTERVAL '7 days', ts, TIMESTAMP '1970-01-01') END AS window_start, len
  FROM latest l CROSS JOIN lengths
), judged AS (
  SELECT *, coalesce(latest >= window_start + len, false) AS late FROM windows
), entries AS (
  SELECT CASE grain WHEN '1d' THEN 'query1_24h' ELSE 'query1_7d' END AS channel, window_start, hour_slot AS id,
         count(DISTINCT (lo, hi)) AS score, count(DISTINCT (lo, hi)) FILTER (WHERE NOT late) AS in_time, count(*) FILTER (WHERE late) AS late_rows
  FROM judged WHERE queue = 'friendship' AND grain <> '1h' GROUP BY ALL
  UNION ALL
  SELECT 'query2_' || grain, window_start, post_id, count(*), count(*) FILTER (WHERE NOT late), count(*) FILTER (WHERE late)
  FROM judged WHERE post_id IS NOT NULL GROUP BY grain, window_start, post_id
  UNION ALL
  SELECT 'query3_' || grain, window_start, user_id, count(*), count(*) FILTER (WHERE NOT late), count(*) FILTER (WHERE late)
  FROM judged GROUP BY grain, window_start, user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel, window_start ORDER BY score DESC, id) AS final_rank,
         row_number() OVER (PARTITION BY channel, window_start ORDER BY in_time DESC, id) AS first_rank
  FROM entries
), lines AS (
  SELECT channel, window_start, CAST(sum(late_rows) AS BIGINT) AS late_rows,
         CASE WHEN channel LIKE 'query1%' THEN strftime(window_start, '%Y-%m-%d') || string_agg(' , ' || in_time || '_' || id, '' ORDER BY id) FILTER (WHERE in_time > 0)
              ELSE strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || id || ' , ' || in_time, '' ORDER BY first_rank) FILTER (WHERE first_rank <= 10 AND in_time > 0) END AS published_line,
         CASE WHEN channel LIKE 'query1%' THEN strftime(window_start, '%Y-%m-%d') || string_agg(' , ' || score || '_' || id, '' ORDER BY id)
              ELSE strftime(window_start, '%Y-%m-%dT%H:%M:%S') || string_agg(' , ' || id || ' , ' || score, '' ORDER BY final_rank) FILTER (WHERE final_rank <= 10) END AS final_line
  FROM ranked GROUP BY channel, window_start
)
SELECT channel, window_start, late_rows, published_line, final_line FROM lines WHERE published_line IS DISTINCT FROM final_line
