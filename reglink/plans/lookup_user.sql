-- The application user with id 1.
SELECT id, name, is_superuser, created_at FROM app_user WHERE id = 1
