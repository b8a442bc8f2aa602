WITH t AS (SELECT DISTINCT * FROM inventory_transactions),
e AS (
  SELECT inventory_lot_id, transaction_type,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS rn
  FROM t WHERE transaction_type IN ('deplete', 'delete')
),
p AS (
  SELECT inventory_lot_id, to_location_id,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY transaction_datetime DESC, transaction_id DESC) AS rn
  FROM t WHERE transaction_type IN ('add', 'move')
),
r AS (
  SELECT g.inventory_lot_id,
         CASE e.transaction_type WHEN 'deplete' THEN 'depleted' WHEN 'delete' THEN 'deleted' ELSE 'active' END AS status,
         p.to_location_id AS location_id
  FROM (SELECT DISTINCT inventory_lot_id FROM t) g
  LEFT JOIN e ON e.inventory_lot_id = g.inventory_lot_id AND e.rn = 1
  LEFT JOIN p ON p.inventory_lot_id = g.inventory_lot_id AND p.rn = 1
)
SELECT l.inventory_lot_id, 'missing_ledger' AS issue, CAST(NULL AS VARCHAR) AS stored_value, CAST(NULL AS VARCHAR) AS ledger_value
FROM inventory_lots l WHERE l.inventory_lot_id NOT IN (SELECT inventory_lot_id FROM r)
UNION ALL
SELECT r.inventory_lot_id, 'missing_lot', NULL, NULL
FROM r WHERE r.inventory_lot_id NOT IN (SELECT inventory_lot_id FROM inventory_lots)
UNION ALL
SELECT l.inventory_lot_id, 'status', l.status, r.status
FROM inventory_lots l JOIN r USING (inventory_lot_id) WHERE l.status IS DISTINCT FROM r.status
UNION ALL
SELECT l.inventory_lot_id, 'location', CAST(l.current_location_id AS VARCHAR), CAST(r.location_id AS VARCHAR)
FROM inventory_lots l JOIN r USING (inventory_lot_id) WHERE l.current_location_id IS DISTINCT FROM r.location_id
