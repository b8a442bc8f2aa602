WITH n AS (
  SELECT TRY_CAST(bin_number AS BIGINT) AS numeric_value, inventory_lot_id, bin_number, status
  FROM inventory_lots
  WHERE regexp_full_match(bin_number, '[0-9]+') AND TRY_CAST(bin_number AS BIGINT) IS NOT NULL
)
SELECT * FROM n WHERE numeric_value IN (SELECT numeric_value FROM n GROUP BY 1 HAVING COUNT(*) > 1)
