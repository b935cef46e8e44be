SELECT delivery_id, comment_id, post_commented FROM comments c
WHERE comment_replied IS NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = c.post_commented)
