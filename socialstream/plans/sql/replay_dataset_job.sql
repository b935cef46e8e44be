, lines AS (
  SELECT 'friendship' AS feed, f.ts, f.delivery_id, r.line FROM friendships f JOIN friendship_log r USING (delivery_id)
  UNION ALL SELECT 'post', p.ts, p.delivery_id, r.line FROM posts p JOIN post_log r USING (delivery_id)
  UNION ALL SELECT 'comment', c.ts, c.delivery_id, r.line FROM comments c JOIN comment_log r USING (delivery_id)
), firsts AS (
  SELECT feed, ts, line, min(delivery_id) AS delivery_id FROM lines GROUP BY feed, ts, line
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY ts, delivery_id) AS position, delivery_id, line FROM firsts
