WITH s AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_bins,
         CAST(COUNT(*) FILTER (WHERE p.purpose_name = 'Event') AS BIGINT) AS event_bins,
         CAST(COUNT(*) FILTER (WHERE p.purpose_name = 'Carryover') AS BIGINT) AS carryover_bins
  FROM inventory_lots l JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
  WHERE l.status = 'active'
), z AS (
  SELECT
    CAST(COUNT(*) FILTER (WHERE l.warehouse_zone = 'A') AS BIGINT) AS zone_a,
    CAST(COUNT(*) FILTER (WHERE l.warehouse_zone = 'B') AS BIGINT) AS zone_b,
    CAST(COUNT(*) FILTER (WHERE l.warehouse_zone = 'C') AS BIGINT) AS zone_c,
    CAST(COUNT(*) FILTER (WHERE l.warehouse_zone = 'D') AS BIGINT) AS zone_d,
    CAST(COUNT(*) FILTER (WHERE l.warehouse_zone = 'E') AS BIGINT) AS zone_e
  FROM inventory_lots l JOIN locations loc ON loc.location_id = l.current_location_id
  WHERE l.status = 'active' AND loc.location_name = 'Warehouse'
), n AS (
  SELECT CASE WHEN length(v) < 6 THEN lpad(v, 6, '0') ELSE v END AS next_bin_number
  FROM (
    SELECT CAST(COALESCE(MAX(TRY_CAST(bin_number AS BIGINT)), 0)::HUGEINT + 1 AS VARCHAR) AS v
    FROM inventory_lots
    WHERE regexp_full_match(bin_number, '[0-9]+') AND TRY_CAST(bin_number AS BIGINT) IS NOT NULL
  )
)
SELECT s.*, z.*, n.* FROM s, z, n
