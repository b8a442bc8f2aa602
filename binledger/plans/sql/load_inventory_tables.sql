SELECT 'categories' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM categories
UNION ALL
SELECT 'storage_purposes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM storage_purposes
UNION ALL
SELECT 'locations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM locations
UNION ALL
SELECT 'store_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM store_events
UNION ALL
SELECT 'inventory_lots' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM inventory_lots
UNION ALL
SELECT 'inventory_transactions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM inventory_transactions
