, edges AS (
  SELECT user_id_1 AS a, user_id_2 AS b FROM friendships WHERE NOT is_marker
  UNION SELECT user_id_2, user_id_1 FROM friendships WHERE NOT is_marker
), reach AS (
  -- recursive: every vertex with every vertex it reaches
  SELECT a AS vertex, a AS other FROM edges
  UNION
  SELECT r.vertex, e.b FROM reach r JOIN edges e ON e.a = r.other
), labels AS (
  SELECT vertex, min(other) AS component_id FROM reach GROUP BY vertex
)
SELECT vertex AS user_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM labels
