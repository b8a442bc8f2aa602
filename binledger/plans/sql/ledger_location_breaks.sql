WITH t AS (SELECT DISTINCT * FROM inventory_transactions)
SELECT t.transaction_id, t.inventory_lot_id, t.transaction_type, t.transaction_datetime, t.from_location_id,
       p.to_location_id AS expected_location_id
FROM t LEFT JOIN LATERAL (
  SELECT e.to_location_id FROM t e
  WHERE e.inventory_lot_id = t.inventory_lot_id AND e.transaction_type IN ('add', 'move')
    AND (e.transaction_datetime, e.transaction_id) < (t.transaction_datetime, t.transaction_id)
  ORDER BY e.transaction_datetime DESC, e.transaction_id DESC LIMIT 1
) p ON TRUE
WHERE t.transaction_type IN ('move', 'deplete', 'delete') AND t.from_location_id IS DISTINCT FROM p.to_location_id
