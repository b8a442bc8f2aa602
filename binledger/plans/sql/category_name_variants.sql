WITH c AS (SELECT *, lower(regexp_replace(COALESCE(category_name, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key FROM categories),
k AS (SELECT name_key, MIN(category_id) AS winner FROM c GROUP BY 1 HAVING COUNT(*) > 1)
SELECT c.name_key, c.category_id, c.category_name, c.is_active,
       CAST((SELECT COUNT(*) FROM inventory_lots l WHERE l.category_id = c.category_id) AS BIGINT) AS bin_count,
       c.category_id = k.winner AS lookup_winner
FROM c JOIN k ON k.name_key = c.name_key
