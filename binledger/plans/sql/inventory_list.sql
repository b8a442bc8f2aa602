WITH d AS (
  SELECT l.inventory_lot_id, l.bin_number, c.category_name, p.purpose_name, loc.location_name,
         l.warehouse_zone, e.event_name, l.status, l.date_added,
         CASE WHEN regexp_full_match(l.bin_number, '[0-9]+') THEN TRY_CAST(l.bin_number AS BIGINT) END AS v
  FROM inventory_lots l
  JOIN categories c ON c.category_id = l.category_id
  JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
  JOIN locations loc ON loc.location_id = l.current_location_id
  LEFT JOIN store_events e ON e.event_id = l.event_id
  WHERE l.status = 'active'
)
SELECT inventory_lot_id, bin_number, category_name, purpose_name, location_name, warehouse_zone,
       event_name, status, date_added,
       CAST(row_number() OVER (ORDER BY v ASC NULLS LAST, bin_number COLLATE "C", inventory_lot_id) AS BIGINT) AS position
FROM d
