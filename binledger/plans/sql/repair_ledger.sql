WITH r AS (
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
g AS (
  SELECT inventory_lot_id, CAST(COUNT(*) AS BIGINT) AS row_count,
         MIN(transaction_datetime) AS first_at, MAX(transaction_datetime) AS last_at
  FROM t GROUP BY inventory_lot_id
)
SELECT g.inventory_lot_id,
       CASE e.transaction_type WHEN 'deplete' THEN 'depleted' WHEN 'delete' THEN 'deleted' ELSE 'active' END AS status,
       p.to_location_id AS location_id, g.row_count, g.first_at, g.last_at
FROM g
LEFT JOIN e ON e.inventory_lot_id = g.inventory_lot_id AND e.rn = 1
LEFT JOIN p ON p.inventory_lot_id = g.inventory_lot_id AND p.rn = 1
),
j AS (
  SELECT l.*, r.inventory_lot_id AS known, r.location_id AS told, COALESCE(r.status, 'active') AS told_status
  FROM inventory_lots l LEFT JOIN r ON r.inventory_lot_id = l.inventory_lot_id
)
SELECT inventory_lot_id, 'add' AS transaction_type, CAST(NULL AS BIGINT) AS from_location_id, current_location_id AS to_location_id
FROM j WHERE known IS NULL
UNION ALL
SELECT inventory_lot_id, 'move', told, current_location_id FROM j WHERE known IS NOT NULL AND told IS DISTINCT FROM current_location_id
UNION ALL
SELECT inventory_lot_id, CASE status WHEN 'depleted' THEN 'deplete' ELSE 'delete' END, current_location_id, NULL
FROM j WHERE status IN ('depleted', 'deleted') AND status <> told_status
