-- Users with id 36 made a superuser.
SELECT id, name, CASE WHEN id = 36 THEN true ELSE is_superuser END AS is_superuser, created_at
FROM app_user
