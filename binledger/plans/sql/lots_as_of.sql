WITH t AS (
  SELECT DISTINCT * FROM inventory_transactions
  WHERE transaction_datetime <= TIMESTAMP '2024-06-01 00:00:00'
),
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
g AS (SELECT DISTINCT inventory_lot_id FROM t)
SELECT g.inventory_lot_id,
       CASE e.transaction_type WHEN 'deplete' THEN 'depleted' WHEN 'delete' THEN 'deleted' ELSE 'active' END AS status,
       p.to_location_id AS location_id
FROM g
LEFT JOIN e ON e.inventory_lot_id = g.inventory_lot_id AND e.rn = 1
LEFT JOIN p ON p.inventory_lot_id = g.inventory_lot_id AND p.rn = 1
