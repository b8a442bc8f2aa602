SELECT status, CAST(COUNT(*) AS BIGINT) AS bin_count FROM inventory_lots GROUP BY status
