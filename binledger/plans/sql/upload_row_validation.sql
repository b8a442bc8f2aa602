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
p AS (SELECT lower(purpose_name) AS k, arg_min(storage_purpose_id, storage_purpose_id) AS id,
             arg_min(purpose_name, storage_purpose_id) AS name FROM storage_purposes GROUP BY 1),
l AS (SELECT lower(location_name) AS k, arg_min(location_id, location_id) AS id,
             arg_min(location_name, location_id) AS name FROM locations GROUP BY 1),
r AS (
  SELECT n.*, p.id AS storage_purpose_id, p.name AS purpose_name, l.id AS location_id, l.name AS location_name
  FROM n
  LEFT JOIN p ON p.k = lower(n.storage_purpose) AND n.storage_purpose <> ''
  LEFT JOIN l ON l.k = lower(n.location) AND n.location <> ''
),
v AS (
  SELECT upload_id, row_number,
    CASE WHEN category = '' OR storage_purpose = '' OR location = '' THEN 'missing'
         WHEN storage_purpose_id IS NULL THEN 'purpose'
         WHEN location_id IS NULL THEN 'location'
         WHEN location_name = 'Warehouse' AND warehouse_zone NOT IN ('A', 'B', 'C', 'D', 'E') THEN 'zone' END AS reason
  FROM r
)
SELECT upload_id, row_number, reason IS NULL AS valid, reason FROM v
