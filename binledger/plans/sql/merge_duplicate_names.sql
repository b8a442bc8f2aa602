WITH c AS (SELECT category_id, MIN(category_id) OVER (PARTITION BY lower(regexp_replace(category_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS kept FROM categories),
e AS (SELECT event_id, MIN(event_id) OVER (PARTITION BY lower(regexp_replace(event_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS kept FROM store_events)
SELECT l.* REPLACE (COALESCE(c.kept, l.category_id) AS category_id, COALESCE(e.kept, l.event_id) AS event_id)
FROM inventory_lots l
LEFT JOIN c ON c.category_id = l.category_id
LEFT JOIN e ON e.event_id = l.event_id
