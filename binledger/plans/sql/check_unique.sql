SELECT DISTINCT * FROM (
  SELECT 'categories' AS table_name, 'unique:category_id' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE category_id IN (SELECT category_id FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'categories' AS table_name, 'unique:category_name' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE category_name IN (SELECT category_name FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NOT NULL GROUP BY category_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'unique:storage_purpose_id' AS rule, CAST(storage_purpose_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IN (SELECT storage_purpose_id FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IS NOT NULL GROUP BY storage_purpose_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'unique:purpose_name' AS rule, CAST(storage_purpose_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IN (SELECT purpose_name FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IS NOT NULL GROUP BY purpose_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'locations' AS table_name, 'unique:location_id' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE location_id IN (SELECT location_id FROM (SELECT DISTINCT * FROM locations) WHERE location_id IS NOT NULL GROUP BY location_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'locations' AS table_name, 'unique:location_name' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE location_name IN (SELECT location_name FROM (SELECT DISTINCT * FROM locations) WHERE location_name IS NOT NULL GROUP BY location_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'store_events' AS table_name, 'unique:event_id' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IN (SELECT event_id FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'store_events' AS table_name, 'unique:event_name' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IN (SELECT event_name FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IS NOT NULL GROUP BY event_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'unique:inventory_lot_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IN (SELECT inventory_lot_id FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IS NOT NULL GROUP BY inventory_lot_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'unique:bin_number' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IN (SELECT bin_number FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IS NOT NULL GROUP BY bin_number HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'unique:transaction_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IN (SELECT transaction_id FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)
)
