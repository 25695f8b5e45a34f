-- Users numbered densely from 1 by creation time, then old id.
SELECT row_number() OVER (ORDER BY created_at, id) AS id, id AS old_id, name, is_superuser, created_at
FROM app_user
