SELECT CASE WHEN length(n) < 6 THEN lpad(n, 6, '0') ELSE n END AS next_bin_number
FROM (
  SELECT CAST(COALESCE(MAX(TRY_CAST(bin_number AS BIGINT)), 0)::HUGEINT + 1 AS VARCHAR) AS n
  FROM inventory_lots
  WHERE regexp_full_match(bin_number, '[0-9]+') AND TRY_CAST(bin_number AS BIGINT) IS NOT NULL
)
