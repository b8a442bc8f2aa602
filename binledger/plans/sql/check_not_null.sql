SELECT DISTINCT * FROM (
  SELECT 'categories' AS table_name, 'not_null:category_id' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:category_name' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:is_active' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE is_active IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'not_null:created_at' AS rule, CAST(category_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM categories) WHERE created_at IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:storage_purpose_id' AS rule, CAST(storage_purpose_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE storage_purpose_id IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:purpose_name' AS rule, CAST(storage_purpose_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE purpose_name IS NULL
  UNION ALL
  SELECT 'storage_purposes' AS table_name, 'not_null:is_active' AS rule, CAST(storage_purpose_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM storage_purposes) WHERE is_active IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:location_id' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE location_id IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:location_name' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE location_name IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:is_active' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE is_active IS NULL
  UNION ALL
  SELECT 'locations' AS table_name, 'not_null:created_at' AS rule, CAST(location_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM locations) WHERE created_at IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:event_id' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_id IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:event_name' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_name IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:is_active' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE is_active IS NULL
  UNION ALL
  SELECT 'store_events' AS table_name, 'not_null:created_at' AS rule, CAST(event_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM store_events) WHERE created_at IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:inventory_lot_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE inventory_lot_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:bin_number' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE bin_number IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:category_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE category_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:storage_purpose_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE storage_purpose_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:current_location_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE current_location_id IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:quantity_on_hand' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE quantity_on_hand IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:status' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE status IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:date_added' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE date_added IS NULL
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'not_null:updated_at' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE updated_at IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_id IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:inventory_lot_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE inventory_lot_id IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_type' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_type IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:quantity' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE quantity IS NULL
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_datetime' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE transaction_datetime IS NULL
)
