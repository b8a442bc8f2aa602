SELECT CAST(row_number() OVER (ORDER BY t.transaction_datetime DESC, t.transaction_id DESC) AS INTEGER) AS position,
       t.transaction_id, t.transaction_datetime, t.transaction_type, l.bin_number, c.category_name,
       COALESCE(src.location_name, '') AS from_location,
       COALESCE(dst.location_name, '') AS to_location,
       COALESCE(t.reason_note, '') AS reason_note
FROM (SELECT DISTINCT * FROM inventory_transactions) t
JOIN inventory_lots l ON l.inventory_lot_id = t.inventory_lot_id
JOIN categories c ON c.category_id = l.category_id
LEFT JOIN locations src ON src.location_id = t.from_location_id
LEFT JOIN locations dst ON dst.location_id = t.to_location_id
ORDER BY t.transaction_datetime DESC, t.transaction_id DESC
LIMIT 100
