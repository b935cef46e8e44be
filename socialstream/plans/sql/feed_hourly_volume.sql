, checked AS (
  SELECT 'friendship' AS feed, received_at, ts, ok FROM fr_checked
  UNION ALL SELECT 'post', received_at, ts, ok FROM po_checked
  UNION ALL SELECT 'comment', received_at, ts, ok FROM co_checked
)
SELECT feed, time_bucket(INTERVAL '1 hour', received_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS hour_start,
       count(*) AS deliveries, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE ok AND (received_at AT TIME ZONE 'UTC') - ts > INTERVAL 1 HOUR) AS late
FROM checked GROUP BY 1, 2
