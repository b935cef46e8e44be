SELECT delivery_id, comment_id, comment_replied FROM comments c
WHERE post_commented IS NULL AND NOT EXISTS (SELECT 1 FROM comments p WHERE p.comment_id = c.comment_replied)
