WITH 
u AS (SELECT DISTINCT upload_id, row_number, bin_number, category, storage_purpose, location, warehouse_zone, event FROM upload_rows),
n AS (
  SELECT upload_id, row_number,
    CASE WHEN regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN '' WHEN length(regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 6 THEN regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') WHEN left(regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1) IN ('+', '-') THEN left(regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1) || lpad(substr(regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 2), 5, '0') ELSE lpad(regexp_replace(COALESCE(bin_number, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 6, '0') END AS bin_number,
    regexp_replace(COALESCE(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category,
    regexp_replace(COALESCE(storage_purpose, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS storage_purpose,
    regexp_replace(COALESCE(location, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS location,
    upper(regexp_replace(COALESCE(warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS warehouse_zone,
    regexp_replace(COALESCE(event, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS event
  FROM u
),
t AS (SELECT DISTINCT upload_id, row_number, uploaded_at FROM upload_rows),
r AS (
  SELECT l.inventory_lot_id, l.warehouse_zone AS stored_zone, c.category_name, p.purpose_name, loc.location_name, e.event_name, n.*,
         row_number() OVER (PARTITION BY l.inventory_lot_id ORDER BY t.uploaded_at DESC, n.upload_id DESC, n.row_number DESC) AS latest
  FROM n JOIN t USING (upload_id, row_number)
  JOIN inventory_lots l ON l.bin_number = n.bin_number AND l.updated_at < t.uploaded_at
  LEFT JOIN categories c ON c.category_id = l.category_id
  LEFT JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
  LEFT JOIN locations loc ON loc.location_id = l.current_location_id
  LEFT JOIN store_events e ON e.event_id = l.event_id
  WHERE n.bin_number <> '' AND n.category <> '' AND n.storage_purpose <> '' AND n.location <> ''
),
f AS (
  SELECT inventory_lot_id, 'category' AS field, category_name AS stored_value, category AS uploaded_value, upload_id, row_number
  FROM r WHERE latest = 1 AND lower(category) IS DISTINCT FROM lower(category_name)
  UNION ALL
  SELECT inventory_lot_id, 'storage_purpose', purpose_name, storage_purpose, upload_id, row_number
  FROM r WHERE latest = 1 AND lower(storage_purpose) IS DISTINCT FROM lower(purpose_name)
  UNION ALL
  SELECT inventory_lot_id, 'location', location_name, location, upload_id, row_number
  FROM r WHERE latest = 1 AND lower(location) IS DISTINCT FROM lower(location_name)
  UNION ALL
  SELECT inventory_lot_id, 'warehouse_zone', stored_zone, warehouse_zone, upload_id, row_number
  FROM r WHERE latest = 1 AND location_name = 'Warehouse' AND lower(location) = 'warehouse' AND warehouse_zone <> '' AND warehouse_zone IS DISTINCT FROM stored_zone
  UNION ALL
  SELECT inventory_lot_id, 'event', event_name, event, upload_id, row_number
  FROM r WHERE latest = 1 AND event <> '' AND event IS DISTINCT FROM event_name
)
SELECT * FROM f
