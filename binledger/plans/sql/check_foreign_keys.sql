SELECT DISTINCT * FROM (
  SELECT 'inventory_lots' AS table_name, 'fk:category_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:storage_purpose_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE storage_purpose_id IS NOT NULL AND storage_purpose_id NOT IN (SELECT storage_purpose_id FROM storage_purposes WHERE storage_purpose_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:current_location_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE current_location_id IS NOT NULL AND current_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'fk:event_id' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM store_events WHERE event_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:inventory_lot_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE inventory_lot_id IS NOT NULL AND inventory_lot_id NOT IN (SELECT inventory_lot_id FROM inventory_lots WHERE inventory_lot_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:from_location_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE from_location_id IS NOT NULL AND from_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:to_location_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE to_location_id IS NOT NULL AND to_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'fk:event_id' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM store_events WHERE event_id IS NOT NULL)
)
