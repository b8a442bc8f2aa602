WITH r AS (
  SELECT b.request_id, b.bin_number,
    COALESCE(loc.location_name = 'Warehouse'
             AND upper(regexp_replace(COALESCE(b.warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('A', 'B', 'C', 'D', 'E'), FALSE) AS zone_fail,
    (b.category_id NOT IN (SELECT category_id FROM categories)
     OR b.storage_purpose_id NOT IN (SELECT storage_purpose_id FROM storage_purposes)
     OR loc.location_id IS NULL
     OR (b.event_id IS NOT NULL AND b.event_id NOT IN (SELECT event_id FROM store_events))) AS invalid,
    b.bin_number IN (SELECT bin_number FROM inventory_lots) AS is_stored
  FROM bin_requests b
  LEFT JOIN (SELECT location_id, MIN(location_name) AS location_name FROM locations GROUP BY 1) loc
    ON loc.location_id = b.location_id
),
w AS (
  SELECT bin_number, MIN(request_id) AS winner FROM r
  WHERE NOT zone_fail AND NOT invalid AND NOT is_stored GROUP BY bin_number
)
SELECT r.request_id, r.bin_number,
  CASE WHEN r.zone_fail THEN 'zone'
       WHEN r.is_stored OR COALESCE(w.winner < r.request_id, FALSE) THEN 'exists'
       WHEN r.invalid THEN 'invalid' ELSE 'created' END AS outcome,
  CASE WHEN r.zone_fail THEN 'Warehouse zone is required for Warehouse bins.'
       WHEN r.is_stored OR COALESCE(w.winner < r.request_id, FALSE)
       THEN 'Bin ' || r.bin_number || ' already exists. Refresh and try again.' END AS message
FROM r LEFT JOIN w ON w.bin_number = r.bin_number
