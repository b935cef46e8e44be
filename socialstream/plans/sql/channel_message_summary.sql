, flagged AS (
  SELECT channel, body, delivery_id,
         coalesce(channel IN ('query1_24h', 'query1_7d', 'query2_1h', 'query2_1d', 'query2_1w', 'query3_1h', 'query3_1d', 'query3_1w') AND instr(body, ',') > 0 AND instr(body, ',') < length(body), false) AS doc,
         channel IN ('query1_24h', 'query1_7d', 'query2_1h', 'query2_1d', 'query2_1w', 'query3_1h', 'query3_1d', 'query3_1w') AS subscribed
  FROM result_msgs
), firsts AS (
  SELECT channel, body, min(delivery_id) AS first_id FROM result_msgs WHERE body IS NOT NULL GROUP BY 1, 2
)
SELECT f.channel, count(*) AS deliveries, count(*) FILTER (WHERE doc) AS documents,
       count(*) FILTER (WHERE subscribed AND NOT doc) AS malformed,
       count(*) FILTER (WHERE f.body IS NOT NULL AND f.delivery_id > x.first_id) AS repeats
FROM flagged f LEFT JOIN firsts x ON f.channel = x.channel AND f.body = x.body
GROUP BY f.channel
