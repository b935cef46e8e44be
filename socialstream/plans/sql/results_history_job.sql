, trimmed AS (
  SELECT channel, received_at, delivery_id, regexp_replace(body, '[ \r\n]+\z', '') AS body, channel LIKE 'query1%' AS histogram
  FROM result_msgs
  WHERE channel IN ('query1_24h', 'query1_7d', 'query2_1h', 'query2_1d', 'query2_1w', 'query3_1h', 'query3_1d', 'query3_1w')
), formed AS (
  SELECT *, string_split(body, ' , ') AS cells,
         CASE WHEN histogram AND regexp_full_match(body, '[0-9]{4}-[0-9]{2}-[0-9]{2}( , [0-9]{1,18}_([0-9]|1[0-9]|2[0-3]))+') THEN try_strptime(split_part(body, ' , ', 1), '%Y-%m-%d')
              WHEN NOT histogram AND regexp_full_match(body, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}( , [0-9]{1,18} , [0-9]{1,18})+')
              THEN try_strptime(split_part(body, ' , ', 1), '%Y-%m-%dT%H:%M:%S') END AS window_start
  FROM trimmed
), newest AS (
  SELECT * FROM formed WHERE window_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel, window_start ORDER BY received_at DESC, delivery_id DESC) = 1
), entries AS (
  SELECT channel, window_start, histogram, cells, unnest(range(1, CASE WHEN histogram THEN len(cells) ELSE (len(cells) + 1) // 2 END)) AS position FROM newest
)
SELECT channel, window_start, CAST(position AS INTEGER) AS position,
       CAST(CASE WHEN histogram THEN split_part(cells[position + 1], '_', 2) ELSE cells[2 * position] END AS BIGINT) AS item_id,
       CAST(CASE WHEN histogram THEN split_part(cells[position + 1], '_', 1) ELSE cells[2 * position + 1] END AS BIGINT) AS amount
FROM entries
