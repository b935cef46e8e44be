-- Ingest rules restated in DuckDB SQL: typed accepted rows of the three
-- input queues.  A trailing CR is dropped, the line is split on '|', and
-- trailing empty fields are dropped.  Times are the first 19 characters read
-- as UTC wall clock; ids are 1 to 18 ASCII digits.
fr_fields AS (
  SELECT delivery_id, received_at, line,
         string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\|+\z', ''), '|') AS f
  FROM friendship_log
), fr_parsed AS (
  SELECT delivery_id, received_at, line, f,
         CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
         coalesce(f[2] = '-1' AND f[3] = '-1', false) AS is_marker,
         coalesce(regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}'), false) AS ids_ok
  FROM fr_fields
), fr_checked AS (
  SELECT *, (line IS NOT NULL AND len(f) = 3 AND ts IS NOT NULL AND (is_marker OR ids_ok)) AS ok
  FROM fr_parsed
), friendships AS (
  SELECT delivery_id, received_at, ts,
         CASE WHEN is_marker THEN -1 ELSE CAST(f[2] AS BIGINT) END AS user_id_1,
         CASE WHEN is_marker THEN -1 ELSE CAST(f[3] AS BIGINT) END AS user_id_2,
         is_marker
  FROM fr_checked WHERE ok
), po_fields AS (
  SELECT delivery_id, received_at, line,
         string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\|+\z', ''), '|') AS f
  FROM post_log
), po_checked AS (
  SELECT *, (line IS NOT NULL AND len(f) = 5 AND ts IS NOT NULL
             AND coalesce(regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}'), false)) AS ok
  FROM (SELECT *,
               CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
        FROM po_fields)
), posts AS (
  SELECT delivery_id, received_at, ts, CAST(f[2] AS BIGINT) AS post_id, CAST(f[3] AS BIGINT) AS user_id,
         f[4] AS post, f[5] AS user_name
  FROM po_checked WHERE ok
), co_fields AS (
  SELECT delivery_id, received_at, line,
         string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '\|+\z', ''), '|') AS f
  FROM comment_log
), co_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts,
         coalesce(len(f) = 7 AND f[6] = '' AND regexp_full_match(f[7], '[0-9]{1,18}'), false) AS is_direct,
         coalesce(len(f) = 6 AND regexp_full_match(f[6], '[0-9]{1,18}'), false) AS is_reply
  FROM co_fields
), co_checked AS (
  SELECT *, (line IS NOT NULL AND ts IS NOT NULL
             AND coalesce(regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}'), false)
             AND (is_direct OR is_reply)) AS ok
  FROM co_parsed
), comments AS (
  SELECT delivery_id, received_at, ts, CAST(f[2] AS BIGINT) AS comment_id, CAST(f[3] AS BIGINT) AS user_id,
         f[4] AS comment, f[5] AS user_name,
         CASE WHEN is_reply THEN CAST(f[6] AS BIGINT) END AS comment_replied,
         CASE WHEN is_direct THEN CAST(f[7] AS BIGINT) END AS post_commented
  FROM co_checked WHERE ok
), pairs AS (
  SELECT delivery_id, ts, CAST(hour(ts) AS INTEGER) AS hour_slot,
         least(user_id_1, user_id_2) AS user_lo, greatest(user_id_1, user_id_2) AS user_hi
  FROM friendships WHERE NOT is_marker
), legacy_pairs AS (
  SELECT delivery_id, ts, CAST(hour(ts) AS INTEGER) AS hour_slot,
         user_id_1 AS user_lo, CASE WHEN user_id_1 < user_id_2 THEN user_id_2 ELSE 0 END AS user_hi
  FROM friendships WHERE NOT is_marker
), direct AS (
  SELECT delivery_id, ts, comment_id, user_id, post_commented AS post_id
  FROM comments WHERE comment_replied IS NULL
), actions AS (
  SELECT 'friendship' AS kind, delivery_id, ts, user_id_1 AS user_id FROM friendships WHERE NOT is_marker
  UNION ALL SELECT 'post', delivery_id, ts, user_id FROM posts
  UNION ALL SELECT 'comment', delivery_id, ts, user_id FROM comments
)
