SELECT p.storage_purpose_id, p.purpose_name,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS bin_count
FROM storage_purposes p
LEFT JOIN inventory_lots l ON l.storage_purpose_id = p.storage_purpose_id AND l.status = 'active'
GROUP BY ALL
