SELECT CAST(date_trunc('month', l.date_added) AS DATE) AS month, l.category_id, c.category_name,
       CAST(COUNT(*) AS BIGINT) AS bins_added
FROM inventory_lots l LEFT JOIN categories c ON c.category_id = l.category_id
GROUP BY ALL
