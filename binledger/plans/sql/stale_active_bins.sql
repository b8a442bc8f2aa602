WITH last AS (
  SELECT inventory_lot_id, MAX(transaction_datetime) AS last_activity
  FROM inventory_transactions GROUP BY inventory_lot_id
),
e AS (SELECT MAX(CAST(transaction_datetime AS DATE)) AS d FROM inventory_transactions),
a AS (
  SELECT l.inventory_lot_id, l.bin_number, l.current_location_id, l.warehouse_zone,
         COALESCE(last.last_activity, l.date_added) AS last_activity
  FROM inventory_lots l LEFT JOIN last ON last.inventory_lot_id = l.inventory_lot_id
  WHERE l.status = 'active'
)
SELECT a.*, CAST(date_diff('day', CAST(a.last_activity AS DATE), e.d) AS BIGINT) AS days_idle
FROM a, e
WHERE date_diff('day', CAST(a.last_activity AS DATE), e.d) > 180
