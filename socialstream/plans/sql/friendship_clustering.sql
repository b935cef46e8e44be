, knows AS (
  SELECT DISTINCT user_lo AS a, user_hi AS b FROM pairs WHERE user_lo < user_hi
), both_ways AS (
  SELECT a, b FROM knows UNION ALL SELECT b, a FROM knows
), triangles AS (
  SELECT x.a AS user_id, count(*) AS triangles FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b JOIN knows k ON k.a = x.b AND k.b = y.b GROUP BY x.a
)
SELECT a AS user_id, count(*) AS friends, coalesce(any_value(triangles), 0) AS triangles,
       CASE WHEN count(*) > 1 THEN coalesce(any_value(triangles), 0) / (count(*) * (count(*) - 1) / 2) END AS clustering
FROM both_ways LEFT JOIN triangles ON user_id = a GROUP BY a
