SELECT 'friendship' AS feed, delivery_id, ts FROM fr_checked
UNION ALL SELECT 'post', delivery_id, ts FROM po_checked
UNION ALL SELECT 'comment', delivery_id, ts FROM co_checked
