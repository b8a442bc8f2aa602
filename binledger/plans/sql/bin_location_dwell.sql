WITH t AS (
  SELECT DISTINCT * FROM inventory_transactions
  WHERE transaction_type IN ('add', 'move', 'deplete', 'delete')
),
n AS (
  SELECT *, lead(transaction_datetime) OVER (
           PARTITION BY inventory_lot_id ORDER BY transaction_datetime, transaction_id) AS end_at
  FROM t
)
SELECT transaction_id AS start_transaction_id, inventory_lot_id, to_location_id AS location_id,
       transaction_datetime AS start_at, end_at,
       CAST(epoch_us(end_at) - epoch_us(transaction_datetime) AS DOUBLE) / 3600000000.0 AS hours
FROM n WHERE transaction_type IN ('add', 'move')
