SELECT 'friendship' AS feed, count(*) AS deliveries, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok) AS rejected, count(*) FILTER (WHERE ok AND is_marker) AS markers,
       count(DISTINCT line) AS distinct_lines
FROM fr_checked
UNION ALL
SELECT 'post', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok), 0, count(DISTINCT line)
FROM po_checked
UNION ALL
SELECT 'comment', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok), 0, count(DISTINCT line)
FROM co_checked
