, spellings AS (
  SELECT user_id, user_name FROM posts UNION SELECT user_id, user_name FROM comments
)
SELECT user_id, count(*) AS names,
       count(DISTINCT lower(trim(regexp_replace(user_name, '\s+', ' ', 'g')))) AS folded
FROM spellings GROUP BY user_id HAVING count(*) > 1
