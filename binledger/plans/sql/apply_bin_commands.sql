WITH 
c AS (
  SELECT DISTINCT b.*, loc.location_name AS dest_name, loc.location_id AS dest_id
  FROM bin_commands b
  LEFT JOIN (SELECT location_id, MIN(location_name) AS location_name FROM locations GROUP BY 1) loc
    ON loc.location_id = b.to_location_id
),
k AS (
  SELECT c.*,
    CASE WHEN c.action IS NULL OR c.action NOT IN ('move', 'deplete', 'delete')
              OR (c.action = 'move' AND c.to_location_id IS NULL) THEN 'ignored'
         WHEN c.action = 'move' AND (c.dest_id IS NULL OR (c.dest_name = 'Warehouse'
              AND upper(regexp_replace(COALESCE(c.warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('A', 'B', 'C', 'D', 'E'))) THEN 'rejected'
         WHEN c.inventory_lot_id NOT IN (SELECT inventory_lot_id FROM inventory_lots) THEN 'unknown_lot'
         ELSE 'applied' END AS outcome,
    CASE WHEN c.dest_name = 'Warehouse' THEN upper(regexp_replace(COALESCE(c.warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS new_zone
  FROM c
),
a AS (SELECT * FROM k WHERE outcome = 'applied'),
mv AS (
  SELECT inventory_lot_id, to_location_id, new_zone,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY request_id DESC) AS rn
  FROM a WHERE action = 'move'
),
en AS (
  SELECT inventory_lot_id, action,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY request_id DESC) AS rn
  FROM a WHERE action IN ('deplete', 'delete')
),
la AS (
  SELECT inventory_lot_id, ts,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY request_id DESC) AS rn
  FROM a
),
lots AS (
  SELECT l.inventory_lot_id, l.bin_number, l.category_id, l.storage_purpose_id,
         CASE WHEN mv.inventory_lot_id IS NOT NULL THEN mv.to_location_id ELSE l.current_location_id END AS current_location_id,
         CASE WHEN mv.inventory_lot_id IS NOT NULL THEN mv.new_zone ELSE l.warehouse_zone END AS warehouse_zone,
         l.event_id, l.quantity_on_hand,
         CASE en.action WHEN 'deplete' THEN 'depleted' WHEN 'delete' THEN 'deleted' ELSE l.status END AS status,
         l.date_added, COALESCE(la.ts, l.updated_at) AS updated_at
  FROM inventory_lots l
  LEFT JOIN mv ON mv.inventory_lot_id = l.inventory_lot_id AND mv.rn = 1
  LEFT JOIN en ON en.inventory_lot_id = l.inventory_lot_id AND en.rn = 1
  LEFT JOIN la ON la.inventory_lot_id = l.inventory_lot_id AND la.rn = 1
)
SELECT * FROM lots
