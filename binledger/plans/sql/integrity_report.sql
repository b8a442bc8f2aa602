SELECT * FROM (
  SELECT 'categories' AS table_name, 'not_null:category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:category_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:is_active' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE is_active IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:created_at' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE created_at IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:storage_purpose_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:purpose_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:is_active' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE is_active IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE location_id IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:location_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE location_name IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:is_active' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE is_active IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:created_at' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE created_at IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:event_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:event_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:is_active' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE is_active IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:created_at' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE created_at IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:inventory_lot_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:bin_number' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE category_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:storage_purpose_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE storage_purpose_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:current_location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE current_location_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:quantity_on_hand' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE quantity_on_hand IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:status' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE status IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:date_added' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE date_added IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:updated_at' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE updated_at IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:inventory_lot_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE inventory_lot_id IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_type' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_type IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:quantity' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE quantity IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_datetime' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_datetime IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'unique:category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE category_id IN (SELECT category_id FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'categories' AS table_name, 'unique:category_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM categories) WHERE category_name IN (SELECT category_name FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NOT NULL GROUP BY category_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'unique:storage_purpose_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IN (SELECT storage_purpose_id FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IS NOT NULL GROUP BY storage_purpose_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'unique:purpose_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IN (SELECT purpose_name FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IS NOT NULL GROUP BY purpose_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'locations' AS table_name, 'unique:location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE location_id IN (SELECT location_id FROM (SELECT DISTINCT * FROM locations) WHERE location_id IS NOT NULL GROUP BY location_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'locations' AS table_name, 'unique:location_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM locations) WHERE location_name IN (SELECT location_name FROM (SELECT DISTINCT * FROM locations) WHERE location_name IS NOT NULL GROUP BY location_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'store_events' AS table_name, 'unique:event_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IN (SELECT event_id FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'store_events' AS table_name, 'unique:event_name' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IN (SELECT event_name FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IS NOT NULL GROUP BY event_name HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'unique:inventory_lot_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IN (SELECT inventory_lot_id FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IS NOT NULL GROUP BY inventory_lot_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'unique:bin_number' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IN (SELECT bin_number FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IS NOT NULL GROUP BY bin_number HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'unique:transaction_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IN (SELECT transaction_id FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:category_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:storage_purpose_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE storage_purpose_id IS NOT NULL AND storage_purpose_id NOT IN (SELECT storage_purpose_id FROM storage_purposes WHERE storage_purpose_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:current_location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE current_location_id IS NOT NULL AND current_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:event_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM store_events WHERE event_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:inventory_lot_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE inventory_lot_id IS NOT NULL AND inventory_lot_id NOT IN (SELECT inventory_lot_id FROM inventory_lots WHERE inventory_lot_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:from_location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE from_location_id IS NOT NULL AND from_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:to_location_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE to_location_id IS NOT NULL AND to_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:event_id' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM store_events WHERE event_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'check:quantity_on_hand' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE quantity_on_hand < 0
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'check:quantity' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE quantity <= 0
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'check:warehouse_zone' AS rule, CAST(COUNT(*) AS BIGINT) AS violations
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE warehouse_zone IS NOT NULL AND warehouse_zone NOT IN ('A', 'B', 'C', 'D', 'E')
) WHERE violations > 0
