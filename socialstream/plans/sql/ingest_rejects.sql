SELECT 'friendship' AS feed, delivery_id, line,
       CASE WHEN line IS NULL THEN 'null line' WHEN len(f) <> 3 THEN 'field count'
            WHEN ts IS NULL THEN 'bad time' ELSE 'bad id' END AS reason
FROM fr_checked WHERE NOT ok
UNION ALL
SELECT 'post', delivery_id, line,
       CASE WHEN line IS NULL THEN 'null line' WHEN len(f) <> 5 THEN 'field count'
            WHEN ts IS NULL THEN 'bad time' ELSE 'bad id' END
FROM po_checked WHERE NOT ok
UNION ALL
SELECT 'comment', delivery_id, line,
       CASE WHEN line IS NULL THEN 'null line' WHEN len(f) NOT IN (6, 7) THEN 'field count'
            WHEN ts IS NULL THEN 'bad time'
            WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}'), false)
              THEN 'bad id'
            ELSE 'parent' END
FROM co_checked WHERE NOT ok
