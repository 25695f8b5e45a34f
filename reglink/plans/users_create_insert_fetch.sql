-- The first of the distinct user names, fetched back with serial id 1.
SELECT CAST(1 AS INTEGER) AS id, name
FROM (SELECT DISTINCT name FROM app_user WHERE name IS NOT NULL ORDER BY name LIMIT 1)
