-- The six contact fields of every subscription as text.
WITH s AS (
    SELECT id, CASE WHEN json_valid(contact) AND json_type(contact) = 'OBJECT' THEN contact END AS obj
    FROM subscription
)
SELECT id,
       obj ->> '$.firstName' AS first_name, obj ->> '$.lastName' AS last_name, obj ->> '$.street' AS street,
       obj ->> '$.streetNumber' AS street_number, obj ->> '$.zip' AS postal_code, obj ->> '$.city' AS city
FROM s
