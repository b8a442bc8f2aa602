SELECT * FROM storage_purposes WHERE is_active
