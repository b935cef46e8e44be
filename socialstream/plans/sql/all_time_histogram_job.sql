, events AS (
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
SELECT marker_delivery_id, marker_ts, hour_slot, friendships FROM snapshots
