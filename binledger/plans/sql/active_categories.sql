SELECT * FROM categories WHERE is_active
