WITH m AS (
  SELECT inventory_lot_id, CAST(COUNT(*) AS BIGINT) AS move_count
  FROM (SELECT DISTINCT * FROM inventory_transactions)
  WHERE transaction_type = 'move' GROUP BY inventory_lot_id
)
SELECT CAST(row_number() OVER (ORDER BY m.move_count DESC, m.inventory_lot_id) AS INTEGER) AS position,
       m.inventory_lot_id, l.bin_number, m.move_count
FROM m LEFT JOIN inventory_lots l ON l.inventory_lot_id = m.inventory_lot_id
ORDER BY position
LIMIT 100
