SELECT CAST(COUNT(*) AS BIGINT) AS total_bins,
       CAST(COUNT(*) FILTER (WHERE p.purpose_name = 'Event') AS BIGINT) AS event_bins,
       CAST(COUNT(*) FILTER (WHERE p.purpose_name = 'Carryover') AS BIGINT) AS carryover_bins
FROM inventory_lots l
JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
WHERE l.status = 'active'
