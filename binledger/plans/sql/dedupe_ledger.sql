SELECT DISTINCT * FROM inventory_transactions
