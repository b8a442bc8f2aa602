SELECT DISTINCT * FROM (
  SELECT 'inventory_lots' AS table_name, 'check:quantity_on_hand' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE quantity_on_hand < 0
  UNION ALL
  SELECT 'inventory_transactions' AS table_name, 'check:quantity' AS rule, CAST(transaction_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_transactions) WHERE quantity <= 0
  UNION ALL
  SELECT 'inventory_lots' AS table_name, 'check:warehouse_zone' AS rule, CAST(inventory_lot_id AS BIGINT) AS row_id
  FROM (SELECT DISTINCT * FROM inventory_lots) WHERE warehouse_zone IS NOT NULL AND warehouse_zone NOT IN ('A', 'B', 'C', 'D', 'E')
)
