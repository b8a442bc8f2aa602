SELECT c.category_id, c.category_name,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS bin_count
FROM categories c
LEFT JOIN inventory_lots l ON l.category_id = c.category_id AND l.status = 'active'
GROUP BY ALL
