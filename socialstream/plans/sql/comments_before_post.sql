SELECT d.delivery_id, d.comment_id, d.post_id, d.ts AS comment_ts, p.post_ts
FROM direct d JOIN (SELECT post_id, min(ts) AS post_ts FROM posts GROUP BY 1) p ON d.post_id = p.post_id
WHERE d.ts < p.post_ts
