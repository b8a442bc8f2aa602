SELECT * FROM inventory_lots WHERE status = 'active'
