SELECT * FROM store_events WHERE is_active
