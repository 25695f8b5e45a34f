-- Users plus one new user per distinct unknown contact name, ids after the largest.
WITH s AS (
    SELECT CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
),
names AS (
    SELECT DISTINCT (obj ->> '$.firstName') || ' ' || (obj ->> '$.lastName') AS name
    FROM s
),
fresh AS (
    SELECT name FROM names
    WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM app_user WHERE name IS NOT NULL)
)
SELECT id, name, is_superuser, created_at FROM app_user
UNION ALL
SELECT coalesce((SELECT max(id) FROM app_user), 0) + row_number() OVER (ORDER BY name),
       name, false, TIMESTAMPTZ '2026-01-01 00:00:00+00'
FROM fresh
