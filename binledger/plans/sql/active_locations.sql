SELECT * FROM locations WHERE is_active
