, parents AS (
  SELECT comment_id, arg_min({'r': comment_replied, 'p': post_commented}, delivery_id) AS first
  FROM comments GROUP BY comment_id
), walk AS (
  -- recursive: from direct comments down their reply trees (each comment has one parent)
  SELECT comment_id, first.p AS root_post_id, 0 AS depth FROM parents WHERE first.p IS NOT NULL
  UNION ALL
  SELECT c.comment_id, w.root_post_id, w.depth + 1
  FROM parents c JOIN walk w ON c.first.r = w.comment_id
), roots AS (
  SELECT p.comment_id, w.root_post_id, CAST(w.depth AS INTEGER) AS depth
  FROM parents p LEFT JOIN walk w ON p.comment_id = w.comment_id
), lines AS (
  SELECT c.delivery_id, c.ts, c.user_id, r.root_post_id AS post_id
  FROM comments c JOIN roots r ON c.comment_id = r.comment_id WHERE r.root_post_id IS NOT NULL
)
SELECT p.post_id,
       coalesce((SELECT count(*) FROM direct d WHERE d.post_id = p.post_id), 0) AS direct_comments,
       count(l.delivery_id) AS thread_comments, count(DISTINCT l.user_id) AS commenters,
       min(l.ts) AS first_comment_ts, max(l.ts) AS last_comment_ts
FROM (SELECT DISTINCT post_id FROM posts) p LEFT JOIN lines l ON l.post_id = p.post_id
GROUP BY p.post_id
